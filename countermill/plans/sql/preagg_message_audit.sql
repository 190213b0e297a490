SELECT topic_partition, topic_offset, CASE
    WHEN verdict != 'good' THEN verdict
    WHEN window_start != time_bucket(INTERVAL 15 MINUTE, window_start)
        OR window_end != window_start + INTERVAL 15 MINUTE THEN 'window_size'
    WHEN min_counter_value > avg_counter_value OR avg_counter_value > max_counter_value
        OR min_counter_value > max_counter_value THEN 'stats_order'
    WHEN max_kpi_name_value IS DISTINCT FROM counter_id || '^' || max_counter_value
        OR min_kpi_name_value IS DISTINCT FROM counter_id || '^' || min_counter_value
        OR sum_kpi_name_value IS DISTINCT FROM counter_id || '^' || sum_counter_value
        THEN 'packed_mismatch'
    END AS reason, msg_value
FROM ${checked_messages} WHERE reason IS NOT NULL
