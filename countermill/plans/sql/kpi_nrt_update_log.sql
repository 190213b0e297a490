WITH readings AS (
    SELECT *, struct_pack(
        core_id, vendor_id, ne_type_id, ne_id, object_name, ne_date, ne_hour, ne_minute
    ) AS g
    FROM ${dated_readings}
), so_far AS (
    SELECT delivery_date, g, counter_id, ${last_value} AS counter_value
    FROM readings JOIN (SELECT DISTINCT g, arrived_at::DATE AS delivery_date FROM readings) USING (g)
    WHERE arrived_at::DATE <= delivery_date GROUP BY ALL
), maps AS (
    SELECT delivery_date, g.*, ${value_map} AS counters,
        delivery_date = max(delivery_date) OVER (PARTITION BY g) AS is_current
    FROM so_far GROUP BY delivery_date, g
)
SELECT delivery_date,
    core_id::BIGINT AS core_id, vendor_id::BIGINT AS vendor_id, ne_type_id::BIGINT AS ne_type_id,
    ne_id, object_name, ne_date, ne_hour, ne_minute,
    kpi_id, kpi_name, ${formula_value} AS value, is_current
FROM (SELECT *, unnest((SELECT list(f) FROM ${minute_formulas} f), max_depth := 2) FROM maps)
