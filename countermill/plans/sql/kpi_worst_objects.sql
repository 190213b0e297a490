WITH days AS (
    SELECT kpi_id, event_time::DATE AS report_date, ne_id, object_name, count(*) AS n_points,
        count(*) FILTER (breaches) AS n_breaches
    FROM ${points} GROUP BY ALL
)
SELECT kpi_id, report_date,
    (row_number() OVER (
        PARTITION BY kpi_id, report_date
        ORDER BY n_breaches / n_points DESC, n_breaches DESC, ne_id NULLS LAST,
            object_name NULLS LAST
    ))::INT AS place,
    ne_id, object_name, n_points, n_breaches, n_breaches / n_points AS breach_share
FROM days WHERE n_breaches > 0 QUALIFY place <= 10
