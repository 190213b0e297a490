WITH counter_readings AS ${parsed_readings}
SELECT core_id::BIGINT AS core_id, vendor_id::BIGINT AS vendor_id, ne_type_id::BIGINT AS ne_type_id,
    ne_id, object_name, strftime(window_start, '%Y-%m-%d') AS ne_date,
    hour(window_start)::INT AS ne_hour, minute(window_start)::INT AS ne_minute,
    kpi_id, kpi_name, value
FROM ${quarter_hour_kpis}
