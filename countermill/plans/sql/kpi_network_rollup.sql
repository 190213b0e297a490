WITH levelled AS (
    SELECT r.*, e.region_id, unnest(['network', 'core', 'vendor', 'type', 'region']) AS level
    FROM ${timed_readings} r LEFT JOIN network_elements e USING (ne_id)
), periods AS (
    SELECT counter_id, counter_value, struct_pack(
        level := level,
        core_id := if(level IN ('core', 'vendor', 'type'), core_id, NULL),
        vendor_id := if(level IN ('vendor', 'type'), vendor_id, NULL),
        ne_type_id := if(level = 'type', ne_type_id, NULL),
        region_id := if(level = 'region', region_id, NULL),
        hour_start := date_trunc('hour', event_time)
    ) AS period
    FROM levelled
)
SELECT * FROM ${period_kpis}
