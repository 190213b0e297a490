WITH names AS (
    SELECT ne_id, event_time, max(ne_name) AS ne_name FROM ${timed_readings}
    WHERE ne_id IS NOT NULL AND ne_name IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM names
    QUALIFY ne_name IS DISTINCT FROM lag(ne_name) OVER (PARTITION BY ne_id ORDER BY event_time)
)
SELECT ne_id, (row_number() OVER element)::INT AS version, ne_name, event_time AS valid_from,
    lead(event_time) OVER element AS valid_to
FROM changes WINDOW element AS (PARTITION BY ne_id ORDER BY event_time)
