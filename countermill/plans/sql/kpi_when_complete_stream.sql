WITH usable AS ${minute_formulas},
needed AS (
    SELECT r.*, kpi_id, n_inputs, struct_pack(
        core_id, vendor_id, ne_type_id, ne_id, object_name, ne_date, ne_hour, ne_minute
    ) AS g
    FROM ${dated_readings} r
    JOIN (SELECT kpi_id, len(inputs) AS n_inputs, unnest(inputs)::BIGINT AS counter_id FROM usable)
        USING (counter_id)
    WHERE counter_value IS NOT NULL
), completions AS (
    SELECT g, kpi_id, max(first_at) AS complete_at
    FROM (SELECT g, kpi_id, n_inputs, counter_id, min(arrived_at) AS first_at FROM needed GROUP BY ALL)
    GROUP BY g, kpi_id, n_inputs HAVING count(*) = n_inputs
), chosen AS (
    SELECT g, kpi_id, complete_at, counter_id, ${last_value} AS counter_value
    FROM needed JOIN completions USING (g, kpi_id) WHERE arrived_at <= complete_at GROUP BY ALL
), maps AS (
    SELECT g.*, kpi_id, complete_at, ${value_map} AS counters
    FROM chosen GROUP BY g, kpi_id, complete_at
)
SELECT core_id::BIGINT AS core_id, vendor_id::BIGINT AS vendor_id, ne_type_id::BIGINT AS ne_type_id,
    ne_id, object_name, ne_date, ne_hour, ne_minute,
    kpi_id, kpi_name, ${formula_value} AS value, complete_at
FROM maps JOIN usable USING (kpi_id)
