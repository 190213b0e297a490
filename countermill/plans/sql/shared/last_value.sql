-- Aggregate: the counter value that counts among several readings.
first(counter_value ORDER BY ne_datetime DESC NULLS LAST, measurement_id DESC NULLS LAST,
    counter_value DESC) FILTER (counter_value IS NOT NULL)
