WITH minutes AS (
    SELECT *, ${valid_time} AS minute_time, row_number() OVER () AS minute_no
    FROM (
        SELECT *, printf('%s %02d:%02d:00', ne_date, ne_hour, ne_minute) AS ne_datetime
        FROM ${minute_groups}
    )
), candidates AS MATERIALIZED (
    SELECT minute_no, ne_date, kpi_id, edit_id, valid_from, program IS NOT NULL AS is_defined,
        if(is_defined, ${formula_value}, NULL) AS value
    FROM (SELECT *, unnest((SELECT list(d) FROM ${definitions} d), max_depth := 2) FROM minutes)
    WHERE edit_id IS NULL OR valid_from <= minute_time
), edited AS (
    SELECT * FROM candidates WHERE edit_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY minute_no, kpi_id ORDER BY valid_from DESC, edit_id DESC)
)
SELECT edited.edit_id, kpi_id,
    CASE WHEN sheet.is_defined IS NULL THEN 'added' WHEN edited.is_defined THEN 'changed'
        ELSE 'retired' END AS effect,
    edited.ne_date, count(*) AS n_minutes,
    count(*) FILTER (edited.value IS DISTINCT FROM sheet.value) AS n_different,
    avg(sheet.value) AS avg_old_value, avg(edited.value) AS avg_new_value,
    max(abs(edited.value - sheet.value)) AS max_change
FROM edited LEFT JOIN (FROM candidates WHERE edit_id IS NULL) sheet USING (minute_no, kpi_id)
WHERE edited.is_defined OR sheet.is_defined
GROUP BY ALL
