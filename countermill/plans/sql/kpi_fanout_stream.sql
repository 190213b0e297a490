SELECT sink, kpi_id, ne_date, count(*) AS n_rows, count(*) - count(value) AS n_null,
    count(*) FILTER (isfinite(value)) AS n_values,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM (SELECT *, unnest(['table', 'topic']) AS sink FROM ${dated_records}) GROUP BY ALL
