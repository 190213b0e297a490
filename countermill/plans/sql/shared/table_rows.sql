-- The relation `computed` in the layout of the KPI table.
SELECT ne_id, NULL::VARCHAR AS measurement_name, NULL::VARCHAR AS ne_name,
    NULL::VARCHAR AS sub_ne_type, ne_hour, ne_minute, NULL::VARCHAR AS ne_datetime, kpi_name, value,
    NULL::VARCHAR AS customer_id, NULL::INT AS region_id, NULL::VARCHAR AS object_id,
    NULL::INT AS tag, object_name, NULL::INT AS service_id, NULL::INT AS ipsla_id,
    NULL::VARCHAR AS value_string, NULL::BIGINT AS qos_id,
    core_id, vendor_id, ne_type_id, ne_date, kpi_id
FROM computed
