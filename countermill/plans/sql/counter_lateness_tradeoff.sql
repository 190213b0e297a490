WITH judged AS (
    SELECT vendor_id, window_end, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL 5 MINUTE, arrived_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 5 MINUTE PRECEDING) AS newest_before
    FROM ${timed_readings}
)
SELECT vendor_id, limit_minutes, count(*) AS n_readings,
    count(*) FILTER (window_end <= newest_before - to_minutes(limit_minutes)) AS n_late,
    n_late / n_readings AS late_share
FROM (SELECT *, unnest([0, 5, 15, 30, 60, 240, 1440]) AS limit_minutes FROM judged)
GROUP BY vendor_id, limit_minutes
