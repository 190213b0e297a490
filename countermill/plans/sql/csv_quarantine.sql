WITH lines AS (
    SELECT 'counter' AS feed, * FROM counter_lines UNION ALL SELECT 'kpi', * FROM kpi_lines
)
SELECT feed, file_id, line_no, verdict AS reason,
    if(verdict = 'bad_number', bad_field, NULL) AS bad_field, line
FROM ${checked_lines} WHERE verdict NOT IN ('good', 'skipped')
