WITH samples AS (
    SELECT ne_id, object_name, counter_id, event_time,
        first(counter_value ORDER BY arrived_at DESC, counter_value DESC)::BIGINT AS v
    FROM ${timed_readings}
    WHERE tag = 'cumulative' AND counter_id IS NOT NULL AND counter_value IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, lag(v) OVER series AS last_v, lag(event_time) OVER series AS last_time
    FROM samples WINDOW series AS (PARTITION BY ne_id, object_name, counter_id ORDER BY event_time)
)
SELECT ne_id, object_name, counter_id, event_time, v < last_v AS is_reset,
    if(is_reset, v, v - last_v) AS delta,
    date_diff('second', last_time, event_time) AS elapsed_seconds, delta / elapsed_seconds AS rate
FROM steps WHERE last_time IS NOT NULL
