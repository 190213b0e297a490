WITH elements AS (
    SELECT event_time::DATE AS report_date, ne_id, counter_id, sum(counter_value) AS total,
        count(counter_value) AS n, min(counter_value) AS low, max(counter_value) AS high
    FROM ${timed_readings} GROUP BY ALL
), variants AS (
    SELECT report_date, NULL AS ne_id, true AS is_network FROM elements
    UNION
    SELECT report_date, ne_id, false FROM elements
), per_counter AS (
    SELECT struct_pack(report_date, ne_id := v.ne_id, is_network) AS period, counter_id,
        sum(e.total) AS total, min(e.low) AS low, max(e.high) AS high,
        sum(e.total)::DOUBLE / nullif(sum(n), 0) AS mean
    FROM variants v LEFT JOIN (SELECT * RENAME (report_date AS day) FROM elements) e
        ON day = report_date AND (is_network OR e.ne_id IS DISTINCT FROM v.ne_id)
    GROUP BY ALL
), effects AS (
    SELECT *, max(value) FILTER (is_network) OVER (PARTITION BY report_date, kpi_id)
        AS network_value, network_value - value AS effect
    FROM ${statistic_kpis}
)
SELECT report_date, kpi_id, kpi_name, row_number() OVER (
        PARTITION BY report_date, kpi_id ORDER BY abs(effect) DESC, ne_id NULLS LAST)::INT AS place,
    ne_id, network_value, effect
FROM effects WHERE effect != 0 QUALIFY place <= 10
