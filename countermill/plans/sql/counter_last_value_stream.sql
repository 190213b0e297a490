WITH samples AS (
    SELECT core_id, vendor_id, ne_type_id, ne_id, object_name, counter_id,
        event_time AS latest_time,
        first(counter_value ORDER BY arrived_at DESC, counter_value DESC) AS latest_value
    FROM ${timed_readings} WHERE counter_id IS NOT NULL AND counter_value IS NOT NULL GROUP BY ALL
)
SELECT *, lead(latest_time) OVER series AS previous_time,
    lead(latest_value) OVER series AS previous_value
FROM samples
WINDOW series AS (
    PARTITION BY core_id, vendor_id, ne_type_id, ne_id, object_name, counter_id
    ORDER BY latest_time DESC)
QUALIFY row_number() OVER series = 1
