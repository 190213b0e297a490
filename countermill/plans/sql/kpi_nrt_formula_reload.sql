WITH in_force AS (
    SELECT *
    FROM (SELECT *, unnest((SELECT list(d) FROM ${definitions} d), max_depth := 2) FROM ${minute_groups})
    WHERE edit_id IS NULL OR valid_from <= delivery_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY core_id, vendor_id, ne_type_id, ne_id, object_name,
            ne_date, ne_hour, ne_minute, kpi_id
        ORDER BY valid_from DESC NULLS LAST, edit_id DESC)
)
SELECT core_id, vendor_id, ne_type_id, ne_id, object_name, ne_date, ne_hour, ne_minute,
    kpi_id, kpi_name, ${formula_value} AS value, edit_id, delivery_date
FROM in_force WHERE program IS NOT NULL
