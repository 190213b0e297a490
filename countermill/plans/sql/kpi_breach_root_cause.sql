WITH RECURSIVE impaired AS (
    SELECT DISTINCT date_trunc('hour', event_time) AS hour_start, ne_id FROM ${points}
    WHERE breaches AND ne_id IS NOT NULL
), links AS (
    SELECT child.hour_start, child.ne_id AS reached, parent.ne_id AS parent
    FROM impaired child JOIN network_elements e ON e.ne_id = child.ne_id
    JOIN impaired parent ON parent.hour_start = child.hour_start AND parent.ne_id = e.parent_ne_id
), walks(hour_start, ne_id, reached) AS (
    SELECT hour_start, ne_id, ne_id FROM impaired
    UNION
    SELECT hour_start, ne_id, parent FROM walks JOIN links USING (hour_start, reached)
), ends AS (
    -- Elements without an impaired parent, and those that their own walk comes back to.
    SELECT hour_start, ne_id AS reached FROM impaired EXCEPT SELECT hour_start, reached FROM links
    UNION
    SELECT hour_start, ne_id FROM walks JOIN links USING (hour_start, reached) WHERE parent = ne_id
)
SELECT hour_start, ne_id, min(reached) AS root_ne_id,
    count(*) OVER (PARTITION BY hour_start, min(reached)) AS n_affected
FROM walks JOIN ends USING (hour_start, reached) GROUP BY hour_start, ne_id
