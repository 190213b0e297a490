WITH sorted AS (
    SELECT vendor_id, granularity, count(*) AS n, count(*) FILTER (delay > 900) AS n_over_limit,
        list(delay ORDER BY delay) AS lags
    FROM (
        SELECT *, floor((epoch_us(arrived_at) - epoch_us(event_time)) / 1e6)::BIGINT AS delay
        FROM ${timed_readings}
    )
    GROUP BY ALL
)
SELECT vendor_id, granularity, n AS n_readings, n_over_limit, lags[(n * 50 + 99) // 100] AS p50_lag,
    lags[(n * 95 + 99) // 100] AS p95_lag, lags[(n * 99 + 99) // 100] AS p99_lag, lags[n] AS max_lag
FROM sorted
