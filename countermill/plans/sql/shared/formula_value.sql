-- The value of the row's `program` over its map `counters`, on a stack whose top comes first.
list_reduce(
    list_prepend([]::DOUBLE[], [
        [
            coalesce(list_position(['+', '-', '*', '/', '~'], step), 0)::DOUBLE,
            CASE WHEN contains(step, '.') THEN try_cast(step AS DOUBLE)
                ELSE coalesce(counters[step], 0) END
        ] FOR step IN program
    ]),
    lambda stack, item: CASE item[1]
        WHEN 0 THEN list_prepend(item[2], stack)
        WHEN 5 THEN list_prepend(-stack[1], stack[2:])
        ELSE list_prepend(CASE item[1]
            WHEN 1 THEN stack[2] + stack[1]
            WHEN 2 THEN stack[2] - stack[1]
            WHEN 3 THEN stack[2] * stack[1]
            ELSE stack[2] / nullif(stack[1], 0) END, stack[3:])
    END
)[1]
