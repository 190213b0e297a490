WITH judged AS MATERIALIZED (
    SELECT *, coalesce(arrived_at::DATE > closed_on, false) AS is_diverted
    FROM (
        SELECT *, list_min(list_filter(
            deliveries,
            lambda day: regexp_full_match(ne_date, '\d{4}-\d\d-\d\d') AND ne_date >= '0001'
                AND day > try_cast(ne_date AS DATE)
        )) AS closed_on
        FROM ${dated_readings},
            (SELECT list(DISTINCT arrived_at::DATE) AS deliveries FROM counter_readings)
    )
), days AS (
    SELECT core_id::BIGINT AS core_id, vendor_id::BIGINT AS vendor_id,
        ne_type_id::BIGINT AS ne_type_id, ne_date, kpi_id, closed_on,
        count(*) FILTER (NOT is_diverted) AS n_accepted, count(*) FILTER (is_diverted) AS n_diverted
    FROM judged, (SELECT kpi_id FROM ${checked_sheet} WHERE raw_status = 'usable') GROUP BY ALL
), kpis AS (
    WITH counter_readings AS (FROM judged WHERE NOT is_diverted) FROM ${minute_kpis}
)
SELECT days.*, count(kpis.kpi_id) AS n_rows, count(value) FILTER (isfinite(value)) AS n_values,
    avg(value) FILTER (isfinite(value)) AS avg_value
FROM days LEFT JOIN kpis ON kpis.kpi_id = days.kpi_id
    AND kpis.core_id IS NOT DISTINCT FROM days.core_id
    AND kpis.vendor_id IS NOT DISTINCT FROM days.vendor_id
    AND kpis.ne_type_id IS NOT DISTINCT FROM days.ne_type_id
    AND kpis.ne_date IS NOT DISTINCT FROM days.ne_date
GROUP BY ALL
