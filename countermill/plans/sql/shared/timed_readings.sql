-- The readings that have a valid time, with their quarter hour.
SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end
FROM (SELECT *, ${valid_time} AS event_time FROM counter_readings)
WHERE event_time IS NOT NULL
