SELECT k.*, EXISTS (
    SELECT 1 FROM ${dated_readings} r
    WHERE r.arrived_at >= TIMESTAMP '2024-03-01'
        AND r.core_id IS NOT DISTINCT FROM k.core_id
        AND r.vendor_id IS NOT DISTINCT FROM k.vendor_id
        AND r.ne_type_id IS NOT DISTINCT FROM k.ne_type_id
        AND r.ne_date IS NOT DISTINCT FROM k.ne_date
) AS rewritten
FROM ${minute_kpis} k
