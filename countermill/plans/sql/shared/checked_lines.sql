-- The relation `lines` split into fields `f` and judged by the typed table's own column list.
WITH layouts AS (
    SELECT
        (SELECT list((column_name, column_type))[3:] FROM (DESCRIBE main.counter_readings))
            AS counters,
        (SELECT list((column_name, column_type))[3:] FROM (DESCRIBE main.kpi_records)) AS kpis
), split AS (
    SELECT *,
        if(feed = 'counter', (SELECT counters FROM layouts), (SELECT kpis FROM layouts)) AS own,
        if(feed = 'counter', (SELECT kpis FROM layouts), (SELECT counters FROM layouts)) AS other,
        regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,"]*),', 1) AS raw
    FROM lines
), unquoted AS (
    SELECT *, [
        nullif(if(t[1] = '"', regexp_replace(t[2:-2], '\\(["\\])', '\1', 'g'), t), '') FOR t IN raw
    ] AS f
    FROM split
), judged AS (
    SELECT *, [
        own[n][1] FOR n IN range(1, len(own) + 1) IF f[n] IS NOT NULL AND NOT CASE own[n][2]
            WHEN 'VARCHAR' THEN true
            WHEN 'DOUBLE' THEN
                regexp_full_match(f[n], 'NaN|-?Infinity|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            WHEN 'INTEGER' THEN
                regexp_full_match(f[n], '[+-]?\d+') AND try_cast(f[n] AS INT) IS NOT NULL
            ELSE regexp_full_match(f[n], '[+-]?\d+') AND try_cast(f[n] AS BIGINT) IS NOT NULL
        END
    ][1] AS bad_field
    FROM unquoted
)
SELECT feed, file_id, line_no, arrived_at, line, f, bad_field, CASE
    WHEN trim(line, ' ') = '' OR line = array_to_string([c[1] FOR c IN own], ',') THEN 'skipped'
    WHEN line = array_to_string([c[1] FOR c IN other], ',') THEN 'foreign_header'
    WHEN len(raw) != len(own) OR array_to_string(raw, ',') != line THEN 'structure'
    WHEN bad_field IS NOT NULL THEN 'bad_number'
    ELSE 'good' END AS verdict
FROM judged
