SELECT window_start, window_end, core_id, vendor_id, ne_type_id, ne_id, object_name, counter_id,
    count(counter_value) AS n_values, avg(counter_value) AS avg_counter_value,
    max(counter_value)::BIGINT AS max_counter_value,
    min(counter_value)::BIGINT AS min_counter_value,
    sum(counter_value)::BIGINT AS sum_counter_value
FROM ${delivered_readings} WHERE NOT is_late GROUP BY ALL
