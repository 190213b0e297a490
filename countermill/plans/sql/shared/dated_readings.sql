-- The readings, with an empty date as null.
SELECT * REPLACE (nullif(ne_date, '') AS ne_date) FROM counter_readings
