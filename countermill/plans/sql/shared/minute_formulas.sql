-- The usable per-minute formulas, and the counters that each names.
WITH formulas AS (
    SELECT kpi_id, kpi_name, ${raw_tokens} AS tokens
    FROM ${checked_sheet} WHERE raw_status = 'usable'
)
SELECT *, list_distinct([t FOR t IN tokens IF regexp_full_match(t, '\d+')]) AS inputs
FROM ${programs}
