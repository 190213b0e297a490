SELECT k.*, e.ne_name, e.sub_ne_type, e.region_id, e.customer_id,
    e.ne_id IS NOT NULL AS in_inventory
FROM ${minute_kpis} k LEFT JOIN network_elements e ON e.ne_id = k.ne_id
