-- The good lines of the KPI files, in the columns of the KPI table.
WITH lines AS (SELECT 'kpi' AS feed, * FROM kpi_lines)
SELECT f[1] AS ne_id, f[20] AS measurement_name, f[2] AS ne_name, f[3] AS sub_ne_type,
    f[4]::INT AS ne_hour, f[5]::INT AS ne_minute, f[6] AS ne_datetime, f[14] AS kpi_name,
    f[15]::DOUBLE AS value, f[7] AS customer_id, f[8]::INT AS region_id, f[16] AS object_id,
    f[21]::INT AS tag, f[19] AS object_name, f[18]::INT AS service_id, f[17]::INT AS ipsla_id,
    f[22] AS value_string, f[24]::BIGINT AS qos_id, f[9]::BIGINT AS core_id,
    f[10]::BIGINT AS vendor_id, f[11]::BIGINT AS ne_type_id, f[12] AS ne_date,
    f[13]::BIGINT AS kpi_id
FROM ${checked_lines} WHERE verdict = 'good'
