-- The value that arrived last per KPI series and time.
SELECT * FROM ${measured_records}
QUALIFY 1 = row_number() OVER (
    PARTITION BY ne_id, object_name, kpi_id, event_time ORDER BY arrived_at DESC, value DESC)
