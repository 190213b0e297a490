WITH keys AS (
    SELECT DISTINCT core_id::VARCHAR AS core_id, vendor_id::VARCHAR AS vendor_id,
        ne_type_id::VARCHAR AS ne_type_id, ne_id, object_name, ne_date,
        ne_hour::VARCHAR AS ne_hour, ne_minute::VARCHAR AS ne_minute
    FROM counter_readings
), listed AS (
    SELECT *, to_json([core_id, vendor_id, ne_type_id])::VARCHAR AS json FROM keys
)
SELECT *, json_merge_patch('{}', to_json(listed))::VARCHAR AS value FROM listed
