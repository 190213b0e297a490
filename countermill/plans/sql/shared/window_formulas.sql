-- The usable per-window formulas, with operands such as SUM6100101.
WITH formulas AS (
    SELECT kpi_id, kpi_name, [
        regexp_replace(token, '^(\d+)\z', '\1.0')
        FOR token IN regexp_extract_all(
            regexp_replace(formula, ' *\( *Counter_0*(\d+) *\)', '\1', 'g'), '[\w.]+|[^ ]')
    ] AS tokens
    FROM ${checked_sheet} WHERE formula_status = 'usable'
)
SELECT * FROM ${programs}
