WITH found AS (
    SELECT *, len([c FOR c IN inputs IF counters[c] IS NOT NULL]) AS n_found
    FROM (
        SELECT *, unnest((SELECT list(f) FROM ${minute_formulas} f), max_depth := 2)
        FROM ${minute_groups}
    )
)
SELECT kpi_id, vendor_id::INT AS vendor_id, ne_type_id::INT AS ne_type_id, ne_date,
    count(*) AS n_groups, count(*) FILTER (n_found = len(inputs)) AS n_complete,
    count(*) FILTER (n_found BETWEEN 1 AND len(inputs) - 1) AS n_partial,
    count(*) FILTER (n_found = 0 AND len(inputs) > 0) AS n_empty
FROM found GROUP BY ALL
