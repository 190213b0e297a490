WITH versions AS (
    SELECT DISTINCT arrived_at, file_id, value, struct_pack(
        core_id, vendor_id, ne_type_id, ne_id, object_name, ne_date, ne_hour, ne_minute, kpi_id
    ) AS k
    FROM ${dated_records}
), linked AS (
    SELECT *, lag(value) OVER history AS old_value, row_number() OVER history AS place
    FROM versions WINDOW history AS (PARTITION BY k ORDER BY arrived_at, file_id, value NULLS FIRST)
)
SELECT k.*, (row_number() OVER (PARTITION BY k ORDER BY place))::INT AS change_no, old_value,
    value AS new_value, arrived_at AS changed_at, file_id
FROM linked WHERE place > 1 AND value IS DISTINCT FROM old_value
