-- The good lines of the counter files, typed.
WITH lines AS (SELECT 'counter' AS feed, * FROM counter_lines)
SELECT file_id, arrived_at, try_cast(f[1] AS INT) AS core_id, try_cast(f[2] AS INT) AS vendor_id,
    try_cast(f[3] AS INT) AS ne_type_id, f[4] AS ne_id, f[5] AS ne_name, f[6] AS object_name,
    f[7] AS ne_date, try_cast(f[8] AS INT) AS ne_hour, try_cast(f[9] AS INT) AS ne_minute,
    f[10] AS ne_datetime, try_cast(f[11] AS INT) AS granularity,
    try_cast(f[12] AS BIGINT) AS measurement_id, f[13] AS measurement_name,
    try_cast(f[14] AS BIGINT) AS counter_id, f[15] AS counter_name,
    try_cast(f[16] AS INT) AS counter_value, f[17] AS tag, f[18] AS sub_ne_type,
    f[19] AS counter_string
FROM ${checked_lines} WHERE verdict = 'good'
