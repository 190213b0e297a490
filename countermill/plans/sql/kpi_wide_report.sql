SELECT ne_id, object_name, date_trunc('hour', event_time) AS hour_start, count(*) AS n_points,
    avg(value) FILTER (kpi_id = 7001) AS kpi_7001, avg(value) FILTER (kpi_id = 7002) AS kpi_7002,
    avg(value) FILTER (kpi_id = 8101) AS kpi_8101, avg(value) FILTER (kpi_id = 8102) AS kpi_8102,
    avg(value) FILTER (kpi_id = 8103) AS kpi_8103, avg(value) FILTER (kpi_id = 8104) AS kpi_8104
FROM ${points} GROUP BY ALL
