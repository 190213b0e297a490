SELECT file_id, arrived_at, core_id, vendor_id, ne_type_id, ne_id, object_name,
    counter_id, counter_value, event_time, horizon
FROM ${delivered_readings} WHERE is_late
