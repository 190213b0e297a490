SELECT * FROM ${loaded_lines}
UNION ALL BY NAME
SELECT * EXCLUDE (file_id, arrived_at, formula_counters) FROM ${dated_records}
