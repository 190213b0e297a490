WITH samples AS (
    SELECT ne_id, object_name, counter_id, event_time,
        first(counter_value ORDER BY arrived_at DESC, counter_value DESC) AS counter_value
    FROM ${timed_readings} WHERE counter_id IS NOT NULL AND counter_value IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, lead(event_time) OVER series AS next_time,
        row_number() OVER series - row_number() OVER (
            PARTITION BY ne_id, object_name, counter_id, counter_value ORDER BY event_time) AS run
    FROM samples WINDOW series AS (PARTITION BY ne_id, object_name, counter_id ORDER BY event_time)
)
SELECT ne_id, object_name, counter_id, counter_value, min(event_time) AS frozen_at,
    last(next_time ORDER BY event_time) AS thawed_at, count(*) AS n_samples
FROM placed WHERE counter_value != 0
GROUP BY ne_id, object_name, counter_id, counter_value, run HAVING n_samples >= 6
