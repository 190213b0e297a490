-- The KPI records with a finite value and a valid time, and whether they breach a limit.
SELECT *,
    coalesce(isfinite(lower_limit) OR isfinite(upper_limit), false) AS has_limit,
    coalesce(isfinite(lower_limit) AND value < lower_limit
        OR isfinite(upper_limit) AND value > upper_limit, false) AS breaches
FROM (SELECT *, ${valid_time} AS event_time FROM kpi_records) LEFT JOIN kpi_limits USING (kpi_id)
WHERE isfinite(value) AND event_time IS NOT NULL
