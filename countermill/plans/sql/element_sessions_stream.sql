WITH times AS (
    SELECT ne_id, event_time, count(*) AS n,
        date_diff('second', lag(event_time) OVER (PARTITION BY ne_id ORDER BY event_time), event_time)
            AS silence
    FROM ${timed_readings} WHERE ne_id IS NOT NULL GROUP BY ne_id, event_time
), numbered AS (
    SELECT *, count(*) FILTER (silence > 5400) OVER (PARTITION BY ne_id ORDER BY event_time) AS place
    FROM times
)
SELECT ne_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
    sum(n)::BIGINT AS n_readings, first(silence ORDER BY event_time) AS silence_before_seconds
FROM numbered GROUP BY ne_id, place
