WITH published AS (
    WITH periods AS (
        SELECT counter_id, counter_value,
            struct_pack(window_start, core_id, vendor_id, ne_type_id, ne_id, object_name) AS period
        FROM ${delivered_readings} WHERE NOT is_late
    )
    SELECT (window_start, core_id, vendor_id, ne_type_id, ne_id, object_name) AS place,
        kpi_id, value AS published, true AS was_published
    FROM ${period_kpis}
), whole AS (
    SELECT (window_start, core_id, vendor_id, ne_type_id, ne_id, object_name) AS place,
        window_start::DATE AS report_date, kpi_id, value
    FROM ${quarter_hour_kpis}
), harmed AS (
    SELECT (window_start, core_id, vendor_id, ne_type_id, ne_id, object_name) AS place
    FROM ${delivered_readings} WHERE is_late
)
SELECT kpi_id, report_date, count(*) AS n_windows,
    count(*) FILTER (was_published IS NULL) AS n_missing,
    count(*) FILTER (was_published AND published IS DISTINCT FROM value) AS n_wrong,
    max(abs(value - if(was_published, published, value))) AS max_error
FROM whole SEMI JOIN harmed USING (place) LEFT JOIN published USING (place, kpi_id)
GROUP BY ALL
