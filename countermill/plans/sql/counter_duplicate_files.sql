WITH files AS (
    SELECT file_id, min(arrived_at) AS arrived_at, count(*) AS n_rows,
        list(fields ORDER BY fields) AS content
    FROM (
        SELECT file_id, arrived_at,
            json_array(*COLUMNS(* EXCLUDE (file_id, arrived_at)))::VARCHAR AS fields
        FROM counter_readings
    )
    GROUP BY file_id
)
SELECT file_id,
    first(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS original_file_id,
    arrived_at, n_rows
FROM files QUALIFY file_id != original_file_id
