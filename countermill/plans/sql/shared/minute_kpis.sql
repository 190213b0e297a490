-- Every per-minute formula for every object and minute.
SELECT core_id, vendor_id, ne_type_id, ne_id, object_name, ne_date, ne_hour, ne_minute,
    kpi_id, kpi_name, ${formula_value} AS value
FROM (SELECT *, unnest((SELECT list(f) FROM ${minute_formulas} f), max_depth := 2) FROM ${minute_groups})
