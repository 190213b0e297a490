-- The tokens of the row's raw_formula, counter ids without leading zeros.
[
    regexp_replace(token, '^0*(\d+)\z', '\1')
    FOR token IN regexp_extract_all(raw_formula, '[0-9.]+|[^ ]')
]
