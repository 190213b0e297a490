WITH counter_readings AS ${parsed_readings}
SELECT * FROM ${minute_kpis}
