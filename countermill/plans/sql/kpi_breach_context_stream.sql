SELECT DISTINCT ne_id, object_name, kpi_id, b.event_time AS breach_time, value, counter_id,
    r.event_time AS reading_time, counter_value
FROM ${measured_records} b JOIN ${timed_readings} r USING (ne_id, object_name)
WHERE breaches AND counter_id IS NOT NULL AND counter_value IS NOT NULL
    AND r.event_time BETWEEN b.event_time - INTERVAL 15 MINUTE AND b.event_time
