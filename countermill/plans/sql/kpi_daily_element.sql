WITH periods AS (
    SELECT counter_id, counter_value,
        struct_pack(report_date, core_id, vendor_id, ne_type_id, ne_id) AS period
    FROM (SELECT *, event_time::DATE AS report_date FROM ${timed_readings})
)
SELECT * FROM ${period_kpis}
