-- Runs of three or more points outside their KPI's limits.
WITH marked AS (
    SELECT *, count(*) FILTER (NOT breaches) OVER series AS run_no,
        lead(event_time) OVER series AS next_time
    FROM ${points} WINDOW series AS (PARTITION BY ne_id, object_name, kpi_id ORDER BY event_time)
)
SELECT ne_id, object_name, kpi_id, min(event_time) AS started_at,
    list(event_time ORDER BY event_time)[3] AS raised_at,
    last(next_time ORDER BY event_time) AS cleared_at,
    count(*) AS n_points, min(value) AS min_value, max(value) AS max_value
FROM marked WHERE breaches GROUP BY ne_id, object_name, kpi_id, run_no HAVING count(*) >= 3
