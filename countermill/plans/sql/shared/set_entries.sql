-- The leftmost value and the number of entries of each name in each packed set.
WITH pieces AS (
    SELECT set_id, unnest(inside) AS piece, unnest(range(len(inside))) AS place
    FROM (SELECT set_id, string_split(packed, '#')[2:-2] AS inside FROM counter_sets)
)
SELECT set_id, trim(split_part(piece, '^', 1)) AS name,
    arg_min(split_part(piece, '^', 2), place)::DOUBLE AS value, count(*) AS n_entries
FROM pieces WHERE regexp_full_match(piece, ' \w+\^-?\d+(\.\d+)? ') GROUP BY ALL
