SELECT window_start, window_end, core_id, vendor_id, ne_type_id, ne_id, object_name, counter_id,
    avg_counter_value, max_counter_value, min_counter_value, sum_counter_value, sent_at,
    count(*) OVER versions AS n_messages
FROM ${checked_messages} WHERE verdict = 'good'
WINDOW versions AS (
    PARTITION BY window_start, window_end, core_id, vendor_id, ne_type_id, ne_id, object_name,
        counter_id)
QUALIFY 1 = row_number() OVER (
    versions ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC)
