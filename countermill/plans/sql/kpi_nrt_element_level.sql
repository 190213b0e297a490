WITH sums AS (
    SELECT core_id::BIGINT AS core_id, vendor_id::BIGINT AS vendor_id, ne_type_id::BIGINT AS ne_type_id,
        ne_id, ne_date, ne_hour, ne_minute, counter_id, sum(counter_value) AS counter_value
    FROM ${minute_values} GROUP BY ALL
), maps AS (
    SELECT * EXCLUDE (counter_id, counter_value), ${value_map} AS counters FROM sums GROUP BY ALL
)
SELECT core_id, vendor_id, ne_type_id, ne_id, ne_date, ne_hour, ne_minute,
    kpi_id, kpi_name, ${formula_value} AS value
FROM (SELECT *, unnest((SELECT list(f) FROM ${minute_formulas} f), max_depth := 2) FROM maps)
