SELECT arrived_at::DATE AS arrival_date, vendor_id, count(*) AS n_rows,
    count(*) - count(t) AS n_bad_time,
    count(t) FILTER (ne_date IS DISTINCT FROM ne_datetime[:10] OR ne_hour IS DISTINCT FROM hour(t)
        OR ne_minute IS DISTINCT FROM minute(t)) AS n_clock_mismatch,
    count(*) FILTER (t > arrived_at) AS n_future,
    count(*) FILTER (t + INTERVAL 7 DAY < arrived_at) AS n_stale,
    count(*) FILTER (core_id IS NULL OR vendor_id IS NULL OR ne_type_id IS NULL OR ne_id IS NULL
        OR counter_id IS NULL) AS n_null_key,
    count(*) - count(counter_value) AS n_null_value,
    count(*) FILTER (counter_value = 2147483647) AS n_saturated
FROM (SELECT *, ${valid_time} AS t FROM counter_readings) GROUP BY ALL
