SELECT * FROM ${minute_kpis}
