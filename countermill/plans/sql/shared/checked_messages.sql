-- The topic's messages with their fields and a verdict.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value ELSE 'null' END AS j
    FROM preagg_messages
), fields AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT[0-9:.]+(Z|[+-][0-9:]+)')
                THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ))) END
            FOR t IN [j ->> '/window/start', j ->> '/window/end']
        ] AS edges,
        edges[1] AS window_start, edges[2] AS window_end,
        try_cast(j ->> 'core_id' AS INT) AS core_id,
        try_cast(j ->> 'vendor_id' AS INT) AS vendor_id,
        try_cast(j ->> 'ne_type_id' AS INT) AS ne_type_id,
        j ->> 'ne_id' AS ne_id, j ->> 'object_name' AS object_name,
        try_cast(j ->> 'counter_id' AS BIGINT) AS counter_id,
        try_cast(j ->> 'avg_counter_value' AS DOUBLE) AS avg_counter_value,
        try_cast(j ->> 'max_counter_value' AS BIGINT) AS max_counter_value,
        try_cast(j ->> 'min_counter_value' AS BIGINT) AS min_counter_value,
        try_cast(j ->> 'sum_counter_value' AS BIGINT) AS sum_counter_value,
        j ->> 'avg_kpi_name_value' AS avg_kpi_name_value,
        j ->> 'max_kpi_name_value' AS max_kpi_name_value,
        j ->> 'min_kpi_name_value' AS min_kpi_name_value,
        j ->> 'sum_kpi_name_value' AS sum_kpi_name_value
    FROM parsed
)
SELECT * EXCLUDE (j, edges, msg_key), CASE
    WHEN json_type(j) != 'OBJECT' THEN 'not_object'
    WHEN window_start IS NULL OR window_end IS NULL THEN 'bad_window'
    WHEN json_type(j, 'avg_counter_value') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR list_bool_or([
            json_type(j, n[1]) != 'NULL' AND (json_type(j, n[1]) NOT LIKE '%BIGINT' OR n[2] IS NULL)
            FOR n IN [
                ('core_id', core_id), ('vendor_id', vendor_id), ('ne_type_id', ne_type_id),
                ('counter_id', counter_id), ('max_counter_value', max_counter_value),
                ('min_counter_value', min_counter_value), ('sum_counter_value', sum_counter_value)
            ]
        ])
        OR list_bool_or([
            json_type(j, t) NOT IN ('NULL', 'VARCHAR')
            FOR t IN ['ne_id', 'object_name', 'avg_kpi_name_value', 'max_kpi_name_value',
                'min_kpi_name_value', 'sum_kpi_name_value']
        ]) THEN 'bad_type'
    ELSE 'good' END AS verdict
FROM fields
