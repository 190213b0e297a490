SELECT date_trunc('hour', arrived_at) AS hour_start, ne_id, count(*) AS n_estimate,
    (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT AS n_total
FROM counter_readings WHERE ne_id IS NOT NULL GROUP BY hour_start, ne_id
QUALIFY 50 * n_estimate >= n_total
