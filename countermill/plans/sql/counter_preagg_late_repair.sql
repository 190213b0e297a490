SELECT window_start, window_end, core_id, vendor_id, ne_type_id, ne_id, object_name, counter_id,
    if(bool_and(is_late), 'insert', 'update') AS action, count(*) FILTER (is_late) AS n_late,
    (sum(counter_value) FILTER (NOT is_late))::BIGINT AS old_sum,
    count(counter_value) AS n_values, avg(counter_value) AS avg_counter_value,
    max(counter_value)::BIGINT AS max_counter_value,
    min(counter_value)::BIGINT AS min_counter_value,
    sum(counter_value)::BIGINT AS sum_counter_value
FROM ${delivered_readings} GROUP BY ALL HAVING bool_or(is_late)
