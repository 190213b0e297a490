WITH computed AS ${minute_kpis}, delivered AS ${current_records},
sides AS (
    SELECT side, if(isfinite(value), value, NULL) AS number, struct_pack(
        core_id, vendor_id, ne_type_id, ne_id, object_name, ne_date, ne_hour, ne_minute, kpi_id
    ) AS k
    FROM (SELECT *, 'c' AS side FROM computed UNION ALL BY NAME SELECT *, 'd' AS side FROM delivered)
    WHERE kpi_id IN (SELECT kpi_id FROM computed INTERSECT SELECT kpi_id FROM delivered)
), pairs AS (
    SELECT k, concat(c.side, d.side) AS found,
        c.number IS NULL AND d.number IS NULL OR coalesce(abs(c.number - d.number) <= 0.5, false)
            AS agrees
    FROM (FROM sides WHERE side = 'c') c FULL JOIN (FROM sides WHERE side = 'd') d USING (k)
)
SELECT k.kpi_id AS kpi_id, k.ne_date AS ne_date, k.ne_id AS ne_id,
    count(*) FILTER (found = 'cd' AND agrees) AS n_agree,
    count(*) FILTER (found = 'cd' AND NOT agrees) AS n_differ,
    count(*) FILTER (found = 'c') AS n_only_computed,
    count(*) FILTER (found = 'd') AS n_only_delivered
FROM pairs GROUP BY ALL
