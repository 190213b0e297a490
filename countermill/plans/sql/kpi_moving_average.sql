SELECT ne_id, object_name, kpi_id, event_time, value, count(*) OVER span AS n_points,
    avg(value) OVER span AS moving_avg, min(value) OVER span AS moving_min,
    max(value) OVER span AS moving_max
FROM ${points}
WINDOW span AS (
    PARTITION BY ne_id, object_name, kpi_id ORDER BY event_time
    RANGE BETWEEN INTERVAL 10799 SECOND PRECEDING AND CURRENT ROW)
