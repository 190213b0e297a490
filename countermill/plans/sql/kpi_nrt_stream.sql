WITH computed AS ${minute_kpis}
SELECT * FROM ${table_rows}
