WITH compared AS (
    SELECT ne_id, object_name, kpi_id, event_time, value,
        median(value) OVER (PARTITION BY ne_id, object_name, kpi_id, hour(event_time)) AS baseline
    FROM ${points}
), spread_out AS (
    SELECT *, median(abs(value - baseline)) OVER series AS spread FROM compared
    WINDOW series AS (PARTITION BY ne_id, object_name, kpi_id)
    QUALIFY count(*) OVER series >= 24
)
SELECT *, (value - baseline) / spread AS score FROM spread_out WHERE spread > 0 AND abs(score) > 20
