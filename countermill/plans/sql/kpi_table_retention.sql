SELECT ne_date, ne_id, kpi_id,
    if(${valid_time} < TIMESTAMP '2024-02-29', 'summary', 'detail') AS tier,
    count(*) AS n_rows, count(number) AS n_values, avg(number) AS avg_value,
    min(number) AS min_value, max(number) AS max_value
FROM (
    SELECT * REPLACE (ne_date || ' 00:00:00' AS ne_datetime),
        if(isfinite(value), value, NULL) AS number
    FROM ${dated_records}
)
GROUP BY ALL
