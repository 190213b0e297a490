WITH points AS (SELECT ne_id, object_name, kpi_id, event_time, value FROM ${points})
SELECT today.*, earlier.value AS previous_value, today.value - earlier.value AS value_change,
    100 * value_change / nullif(abs(earlier.value), 0) AS change_pct
FROM points today LEFT JOIN points earlier
    ON earlier.ne_id IS NOT DISTINCT FROM today.ne_id
    AND earlier.object_name IS NOT DISTINCT FROM today.object_name
    AND earlier.kpi_id IS NOT DISTINCT FROM today.kpi_id
    AND earlier.event_time = today.event_time - INTERVAL 24 HOUR
