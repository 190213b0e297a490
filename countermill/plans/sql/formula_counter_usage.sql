WITH mentions AS (
    SELECT kpi_id, unnest(inputs) AS digits FROM ${minute_formulas}
    UNION
    SELECT kpi_id, unnest([t[4:] FOR t IN tokens IF regexp_matches(t, '^[A-Z]')])
    FROM ${window_formulas}
), named AS (
    SELECT digits::BIGINT AS counter_id, list(kpi_id ORDER BY kpi_id) AS kpis
    FROM mentions GROUP BY ALL
), reported AS (
    SELECT counter_id, count(*) AS n, count(DISTINCT ne_id) AS elements FROM counter_readings
    WHERE counter_id IS NOT NULL GROUP BY ALL
)
SELECT counter_id, coalesce(kpis, []) AS kpi_ids, coalesce(n, 0) AS n_readings,
    coalesce(elements, 0) AS n_elements,
    CASE WHEN n IS NULL THEN 'never_reported' WHEN kpis IS NULL THEN 'unused' ELSE 'used' END
        AS status
FROM reported FULL JOIN named USING (counter_id)
