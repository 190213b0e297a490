WITH readings AS (
    SELECT *, event_time::DATE AS report_date, date_trunc('hour', event_time) AS busy_hour_start,
        (sum(counter_value) FILTER (counter_id = 6100101)
            OVER (PARTITION BY ne_id, date_trunc('hour', event_time)))::BIGINT AS traffic
    FROM ${timed_readings}
), periods AS (
    SELECT counter_id, counter_value,
        struct_pack(ne_id, report_date, busy_hour_start, traffic) AS period
    FROM readings WHERE traffic IS NOT NULL
    QUALIFY 1 = rank() OVER (PARTITION BY ne_id, report_date ORDER BY traffic DESC, busy_hour_start)
)
SELECT * FROM ${period_kpis}
