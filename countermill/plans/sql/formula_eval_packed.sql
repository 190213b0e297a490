WITH shaped AS (
    SELECT set_id, replace(raw_formula, '"', '') AS text,
        regexp_replace(replace(text, '#', '?'), '\d+\.\d+|\w+', '#', 'g') AS shape
    FROM counter_sets
), formulas AS (
    SELECT set_id, if(${well_formed}, regexp_extract_all(text, '[\w.]+|[^ ]'), NULL) AS tokens
    FROM shaped
), evaluated AS (
    SELECT set_id, tokens, ${formula_value} AS value
    FROM ${programs} LEFT JOIN (
        SELECT set_id, map_from_entries(list((name, value))) AS counters
        FROM ${set_entries} GROUP BY set_id
    ) USING (set_id)
)
SELECT set_id, value, CASE WHEN tokens IS NULL THEN 'bad_formula'
    WHEN value IS NULL THEN 'division_by_zero' ELSE 'ok' END AS status
FROM evaluated
