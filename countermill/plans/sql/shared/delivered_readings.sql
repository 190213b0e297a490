-- The timed readings with their daily delivery's horizon, and whether they are late.
WITH horizons AS (
    SELECT arrived_at::DATE AS delivery,
        max(max(event_time)) OVER (
            ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 15 MINUTE AS horizon
    FROM ${timed_readings} GROUP BY delivery
)
SELECT *, coalesce(window_end <= horizon, false) AS is_late
FROM ${timed_readings} JOIN horizons ON delivery = arrived_at::DATE
