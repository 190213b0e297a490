SELECT DISTINCT * EXCLUDE (file_id, arrived_at) FROM counter_readings
