WITH points AS (
    SELECT * FROM ${measured_records}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, service_id, qos_id, ne_id, object_name, kpi_id, event_time
        ORDER BY arrived_at DESC, value DESC)
)
SELECT customer_id, service_id, qos_id, kpi_id, event_time::DATE AS report_date,
    count(*) AS n_points, count(*) FILTER (breaches) AS n_breaches,
    count(*) FILTER (NOT breaches) / count(*) AS compliance, avg(value) AS avg_value,
    list(value ORDER BY value)[(count(*) * 95 + 99) // 100] AS p95_value
FROM points GROUP BY ALL
