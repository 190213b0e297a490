-- Every per-window formula over the newest good message of each window, object and counter.
WITH per_counter AS (
    SELECT counter_id, min_counter_value AS low, max_counter_value AS high,
        avg_counter_value AS mean, sum_counter_value AS total,
        struct_pack(
            core_id := core_id::BIGINT, vendor_id := vendor_id::BIGINT,
            ne_type_id := ne_type_id::BIGINT, ne_id := ne_id, object_name := object_name,
            ne_date := strftime(window_start, '%Y-%m-%d'), ne_hour := hour(window_start)::INT,
            ne_minute := minute(window_start)::INT
        ) AS period
    FROM ${checked_messages} WHERE verdict = 'good'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY period, counter_id
        ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC)
)
SELECT * FROM ${statistic_kpis}
