-- The current record per KPI, object and minute.
SELECT core_id, vendor_id, ne_type_id, ne_id, object_name, ne_date, ne_hour, ne_minute, kpi_id,
    value, arrived_at, file_id
FROM ${dated_records}
QUALIFY 1 = row_number() OVER (
    PARTITION BY core_id, vendor_id, ne_type_id, ne_id, object_name, ne_date, ne_hour, ne_minute,
        kpi_id
    ORDER BY arrived_at DESC, file_id DESC, value DESC NULLS LAST)
