SELECT * FROM ${quarter_hour_kpis}
