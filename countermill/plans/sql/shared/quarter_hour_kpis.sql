-- Every per-window formula for every object and quarter hour.
WITH periods AS (
    SELECT counter_id, counter_value,
        struct_pack(window_start, window_end, core_id, vendor_id, ne_type_id, ne_id, object_name)
            AS period
    FROM ${timed_readings}
)
SELECT * FROM ${period_kpis}
