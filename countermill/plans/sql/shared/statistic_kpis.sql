-- Every per-window formula for each `period` of the relation `per_counter`.
WITH maps AS (
    SELECT period, map_from_entries(flatten(list([
        ('MIN' || counter_id, low::DOUBLE), ('MAX' || counter_id, high::DOUBLE),
        ('AVG' || counter_id, mean::DOUBLE), ('SUM' || counter_id, total::DOUBLE)
    ]) FILTER (counter_id IS NOT NULL))) AS counters
    FROM per_counter GROUP BY period
)
SELECT period.*, kpi_id, kpi_name, ${formula_value} AS value
FROM (SELECT *, unnest((SELECT list(f) FROM ${window_formulas} f), max_depth := 2) FROM maps)
