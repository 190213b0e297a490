WITH RECURSIVE reaches(dependent, ne_id) AS (
    SELECT ne_id, ne_id FROM network_elements
    UNION
    SELECT dependent, parent_ne_id FROM reaches JOIN network_elements USING (ne_id)
), volumes AS (
    SELECT e.ne_id, coalesce(sum(counter_value), 0)::BIGINT AS volume
    FROM network_elements e
    LEFT JOIN counter_readings r ON r.ne_id = e.ne_id AND counter_id = 6100201
    GROUP BY ALL
)
SELECT ne_id, count(*) AS n_dependents, own.volume AS own_volume,
    sum(below.volume)::BIGINT AS total_volume
FROM reaches JOIN volumes own USING (ne_id) JOIN volumes below(dependent) USING (dependent)
GROUP BY ALL
