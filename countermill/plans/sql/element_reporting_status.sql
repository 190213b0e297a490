WITH seen AS (
    SELECT ne_id, max(event_time) AS last_seen, count(*) AS n FROM ${timed_readings} GROUP BY ALL
)
SELECT coalesce(e.ne_id, s.ne_id) AS ne_id, CASE
    WHEN e.ne_id IS NULL THEN 'unlisted'
    WHEN last_seen IS NULL THEN 'never'
    WHEN last_seen + INTERVAL 2 HOUR < (SELECT max(last_seen) FROM seen) THEN 'silent'
    ELSE 'active' END AS status, last_seen, coalesce(n, 0) AS n_readings
FROM network_elements e FULL JOIN seen s ON s.ne_id = e.ne_id
WHERE coalesce(e.ne_id, s.ne_id) IS NOT NULL
