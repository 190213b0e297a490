-- The sheet's per-minute formulas and the well-formed edits. An edit without a program retires.
WITH edits AS (
    SELECT * REPLACE (coalesce(trim(replace(raw_formula, '"', ''), ' '), '') AS raw_formula)
    FROM formula_edits
), shaped AS (
    SELECT *, regexp_replace(replace(raw_formula, '#', '?'), '\d+\.\d+|\d{1,18}', '#', 'g') AS shape
    FROM edits
), formulas AS (
    SELECT *, ${raw_tokens} AS tokens FROM shaped WHERE raw_formula = '' OR ${well_formed}
)
SELECT kpi_id, kpi_name, program, edit_id, valid_from FROM ${programs}
UNION ALL
SELECT kpi_id, kpi_name, program, NULL, NULL FROM ${minute_formulas}
