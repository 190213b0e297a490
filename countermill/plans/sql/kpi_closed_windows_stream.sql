SELECT * FROM ${quarter_hour_kpis}
WHERE window_end <= (SELECT max(event_time) FROM ${timed_readings}) - INTERVAL 15 MINUTE
