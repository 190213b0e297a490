WITH readings AS (
    SELECT *, struct_pack(ne_id, object_name, report_date := event_time::DATE) AS g
    FROM ${timed_readings}
), periods AS (
    SELECT g, granularity AS period_minutes FROM readings WHERE granularity > 0
    GROUP BY g, granularity
    QUALIFY 1 = row_number() OVER (PARTITION BY g ORDER BY count(*) DESC, granularity)
), slots AS (
    SELECT DISTINCT g, period_minutes,
        (60 * hour(event_time) + minute(event_time)) // period_minutes AS slot
    FROM readings JOIN periods USING (g)
)
SELECT g.*, period_minutes, count(*) AS n_received, max(slot) - min(slot) + 1 AS n_expected,
    n_received / n_expected AS completeness, coalesce(max(gap), 0) AS longest_gap
FROM (SELECT *, slot - lag(slot) OVER (PARTITION BY g ORDER BY slot) - 1 AS gap FROM slots)
GROUP BY g, period_minutes
