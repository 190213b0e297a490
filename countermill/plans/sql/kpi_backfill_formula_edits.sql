WITH minutes AS (
    SELECT *, ${valid_time} AS minute_time
    FROM (
        SELECT *, printf('%s %02d:%02d:00', ne_date, ne_hour, ne_minute) AS ne_datetime
        FROM ${minute_groups}
    )
), in_force AS (
    SELECT *
    FROM (SELECT *, unnest((SELECT list(d) FROM ${definitions} d), max_depth := 2) FROM minutes)
    WHERE edit_id IS NULL OR valid_from <= minute_time
    QUALIFY 1 = row_number() OVER (
        PARTITION BY core_id, vendor_id, ne_type_id, ne_id, object_name,
            ne_date, ne_hour, ne_minute, kpi_id
        ORDER BY valid_from DESC NULLS LAST, edit_id DESC)
)
SELECT core_id, vendor_id, ne_type_id, ne_id, object_name, ne_date, ne_hour, ne_minute,
    kpi_id, kpi_name, ${formula_value} AS value, edit_id
FROM in_force WHERE program IS NOT NULL
