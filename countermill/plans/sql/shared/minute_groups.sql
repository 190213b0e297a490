-- The counters of each object and minute.
SELECT core_id::BIGINT AS core_id, vendor_id::BIGINT AS vendor_id, ne_type_id::BIGINT AS ne_type_id,
    ne_id, object_name, ne_date, ne_hour, ne_minute,
    ${value_map} AS counters, max(last_arrival)::DATE AS delivery_date
FROM ${minute_values} GROUP BY ALL
