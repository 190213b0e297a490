WITH fits AS (
    SELECT ne_id, object_name, kpi_id, count(*) AS n_points,
        if(min(value) = max(value), 0, regr_slope(value, days)) AS slope_per_day,
        regr_intercept(value, days) AS fitted_last, lower_limit, upper_limit
    FROM (
        SELECT *, date_diff(
            'second', max(event_time) OVER (PARTITION BY ne_id, object_name, kpi_id), event_time
        ) / 86400 AS days
        FROM ${points}
    )
    GROUP BY ALL HAVING count(*) >= 24
), heading AS (
    SELECT * EXCLUDE (lower_limit, upper_limit),
        CASE sign(slope_per_day) WHEN 1 THEN upper_limit WHEN -1 THEN lower_limit END AS ahead
    FROM fits
)
SELECT * EXCLUDE (ahead),
    if(isfinite(ahead), greatest((ahead - fitted_last) / slope_per_day, 0), NULL) AS days_to_limit
FROM heading
