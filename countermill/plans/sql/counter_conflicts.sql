SELECT core_id, vendor_id, ne_type_id, ne_id, object_name, ne_date, ne_hour, ne_minute, counter_id,
    count(*) AS n_readings, count(DISTINCT counter_value) AS n_distinct,
    min(counter_value) AS min_value, max(counter_value) AS max_value, ${last_value} AS chosen_value
FROM ${dated_readings} WHERE counter_id IS NOT NULL AND counter_value IS NOT NULL
GROUP BY ALL HAVING n_distinct > 1
