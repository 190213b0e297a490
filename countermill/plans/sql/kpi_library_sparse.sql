WITH formula_sheet AS (SELECT * FROM formula_library)
SELECT core_id, vendor_id, ne_type_id, ne_id, object_name, ne_date, ne_hour, ne_minute,
    kpi_id, kpi_name, ${formula_value} AS value
FROM (SELECT *, unnest(map_keys(counters)) AS reported FROM ${minute_groups})
JOIN ${minute_formulas} ON reported = list_max(inputs)
WHERE list_has_all(map_keys(counters), inputs)
