-- Aggregate: the map `counters` for per-minute formulas.
map_from_entries(
    list((counter_id::VARCHAR, counter_value::DOUBLE))
    FILTER (counter_id IS NOT NULL AND counter_value IS NOT NULL)
)
