-- The value that counts per object, minute and counter.
SELECT core_id, vendor_id, ne_type_id, ne_id, object_name, ne_date, ne_hour, ne_minute, counter_id,
    ${last_value} AS counter_value, max(arrived_at) AS last_arrival
FROM ${dated_readings} GROUP BY ALL
