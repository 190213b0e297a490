-- The cleaned rows of formula_sheet, with the status of both formulas.
WITH cleaned AS (
    SELECT DISTINCT
        try_cast(regexp_extract(trim(replace(kpi_id, '"', ''), ' '), '^[0-9]{1,18}\z') AS BIGINT)
            AS kpi_id,
        kpi_name,
        trim(replace(formula, '"', ''), ' ') AS formula,
        trim(replace(raw_formula, '"', ''), ' ') AS raw_formula
    FROM formula_sheet
), judged AS (
    SELECT *,
        CASE WHEN kpi_id IS NULL THEN 'bad_id'
            WHEN count(*) OVER (PARTITION BY kpi_id) > 1 THEN 'repeated_id' END AS id_fault,
        [${well_formed} FOR shape IN [
            regexp_replace(replace(formula, '#', '?'),
                '(MIN|MAX|AVG|SUM) *\( *Counter_\d{1,18} *\)|\d+\.\d+|\d{1,18}', '#', 'g'),
            regexp_replace(replace(raw_formula, '#', '?'), '\d+\.\d+|\d{1,18}', '#', 'g')
        ]] AS fine
    FROM cleaned
)
SELECT kpi_id, kpi_name, formula, raw_formula,
    coalesce(id_fault, CASE WHEN coalesce(formula, '') = '' THEN 'blank'
        WHEN fine[1] THEN 'usable' ELSE 'malformed' END) AS formula_status,
    coalesce(id_fault, CASE WHEN coalesce(raw_formula, '') = '' THEN 'blank'
        WHEN fine[2] THEN 'usable' ELSE 'malformed' END) AS raw_status
FROM judged
