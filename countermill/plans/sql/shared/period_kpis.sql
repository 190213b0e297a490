-- Every per-window formula for each `period` of the relation `periods`, which holds readings.
WITH per_counter AS (
    SELECT period, counter_id, min(counter_value) AS low, max(counter_value) AS high,
        avg(counter_value) AS mean, sum(counter_value) AS total
    FROM periods GROUP BY ALL
)
SELECT * FROM ${statistic_kpis}
