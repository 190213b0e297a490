SELECT ne_id, measurement_name, ne_name, sub_ne_type, ne_hour, ne_minute, ne_datetime, kpi_name,
    value, customer_id, region_id, object_id, tag, object_name, service_id, ipsla_id, value_string,
    qos_id, core_id, vendor_id, ne_type_id, ne_date, kpi_id
FROM kpi_records WHERE kpi_id = 7001 AND ne_date = '2024-02-29'
