SELECT core_id, vendor_id, ne_type_id, ne_id, object_name, ne_date, ne_hour, ne_minute,
    concat('# ', string_agg(pair, ' # ' ORDER BY pair), ' #') AS packed, count(pair) AS n_pairs
FROM (SELECT *, counter_id || '^' || counter_value AS pair FROM counter_readings) GROUP BY ALL
