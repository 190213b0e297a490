SELECT * EXCLUDE (last_arrival) FROM ${minute_values}
WHERE counter_id IS NOT NULL AND counter_value IS NOT NULL
