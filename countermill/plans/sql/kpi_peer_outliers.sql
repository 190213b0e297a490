WITH points AS (
    SELECT * FROM ${measured_records}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ne_type_id, ne_id, object_name, kpi_id, event_time
        ORDER BY arrived_at DESC, value DESC)
), days AS (
    SELECT kpi_id, ne_type_id, event_time::DATE AS report_date, ne_id, object_name,
        avg(value) AS avg_value
    FROM points GROUP BY ALL
), compared AS (
    SELECT *, median(avg_value) OVER (PARTITION BY kpi_id, ne_type_id, report_date) AS baseline
    FROM days
), spread_out AS (
    SELECT *, median(abs(avg_value - baseline)) OVER peers AS spread FROM compared
    WINDOW peers AS (PARTITION BY kpi_id, ne_type_id, report_date)
    QUALIFY count(*) OVER peers >= 8
)
SELECT *, (avg_value - baseline) / spread AS score FROM spread_out
WHERE spread > 1e-9 * abs(baseline) AND abs(score) > 5
