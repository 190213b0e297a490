WITH computed AS ${message_kpis}
SELECT * FROM ${table_rows}
