-- Whether `shape`, a formula with a # for each operand, is arithmetic.
regexp_full_match(replace(shape, ' ', ''), '[-(]*#\)*([-+*/][-(]*#\)*)*')
AND length(replace(shape, '(', '')) = length(replace(shape, ')', ''))
AND list_bool_and([
    length(replace(shape[:n], '(', '')) <= length(replace(shape[:n], ')', ''))
    FOR n IN range(1, length(shape) + 1)
])
