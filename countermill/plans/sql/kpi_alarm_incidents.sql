WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS id, a.*, parent_ne_id, customer_id,
        coalesce(cleared_at, 'infinity') AS ended_at
    FROM ${alarms} a LEFT JOIN network_elements USING (ne_id) WHERE ne_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM numbered a, numbered b
    WHERE a.started_at < b.ended_at AND b.started_at < a.ended_at
        AND (a.ne_id IN (b.ne_id, b.parent_ne_id) OR b.ne_id = a.parent_ne_id)
), reached(id, other) AS (
    FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT min(started_at) AS opened_at, first(ne_id ORDER BY started_at, ne_id) AS first_ne_id,
    nullif(max(ended_at), 'infinity') AS closed_at, count(*) AS n_alarms,
    count(DISTINCT ne_id) AS n_elements, count(DISTINCT customer_id) AS n_customers,
    list_sort(list(DISTINCT kpi_id)) AS kpi_ids
FROM numbered JOIN (SELECT id, min(other) AS incident FROM reached GROUP BY id) USING (id)
GROUP BY incident
