WITH points AS ${points}
SELECT a.ne_id, a.kpi_id AS kpi_a, b.kpi_id AS kpi_b, count(*) AS n_pairs,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS correlation
FROM points a JOIN points b
    ON a.ne_id IS NOT DISTINCT FROM b.ne_id AND a.object_name IS NOT DISTINCT FROM b.object_name
    AND a.event_time = b.event_time AND a.kpi_id < b.kpi_id
GROUP BY ALL HAVING count(*) >= 3
