WITH samples AS (
    SELECT ne_id, object_name, counter_id, granularity, date_trunc('minute', event_time) AS t,
        first(counter_value ORDER BY arrived_at DESC, counter_value DESC)::DOUBLE AS v
    FROM ${timed_readings}
    WHERE counter_id IS NOT NULL AND granularity > 0 AND counter_value IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, lead(v) OVER series AS next_v,
        date_diff('minute', t, lead(t) OVER series) / granularity AS n
    FROM samples
    WINDOW series AS (PARTITION BY ne_id, object_name, counter_id, granularity ORDER BY t)
)
SELECT ne_id, object_name, counter_id, granularity, t + to_minutes(k * granularity) AS event_time,
    v + (next_v - v) * k / n AS filled_value
FROM (SELECT *, unnest(range(1, n::BIGINT)) AS k FROM steps WHERE n IN (2, 3, 4, 5))
