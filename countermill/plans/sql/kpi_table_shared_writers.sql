SELECT core_id, vendor_id, ne_type_id, ne_date, kpi_id, count(*) AS n_rows,
    count(*) FILTER (isfinite(value)) AS n_values,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM (${minute_kpis} UNION ALL BY NAME ${message_kpis} UNION ALL BY NAME ${dated_records})
GROUP BY ALL
