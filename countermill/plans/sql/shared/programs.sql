-- The relation `formulas`, with its `tokens` in postfix order as `program`; ~ is unary minus.
WITH placed AS (
    SELECT tokens, unnest(tokens) AS token, unnest(range(len(tokens))) AS place
    FROM (SELECT DISTINCT tokens FROM formulas)
), nested AS (
    SELECT tokens, place,
        CASE WHEN token = '-' AND lag(token, 1, '(') OVER earlier IN ('(', '+', '-', '*', '/')
            THEN '~' ELSE token END AS step,
        sum(CASE token WHEN '(' THEN 10 WHEN ')' THEN -10 ELSE 0 END) OVER earlier AS depth
    FROM placed
    WINDOW earlier AS (PARTITION BY tokens ORDER BY place)
), ranked AS (
    SELECT *, depth + CASE WHEN step IN ('+', '-') THEN 1 WHEN step IN ('*', '/') THEN 2
        WHEN step = '~' THEN 3 END AS strength
    FROM nested WHERE step NOT IN ('(', ')')
), due AS (
    -- An operator is due just before the next binary operator that binds no tighter.
    SELECT own.tokens, own.place, own.step,
        CASE WHEN own.strength IS NULL THEN own.place
            ELSE coalesce(min(later.place), len(own.tokens)) END AS due_at
    FROM ranked own LEFT JOIN ranked later
        ON later.tokens = own.tokens AND later.place > own.place
        AND later.step != '~' AND later.strength <= own.strength
    GROUP BY own.tokens, own.place, own.step, own.strength
)
SELECT formulas.*, program
FROM formulas LEFT JOIN (
    SELECT tokens, list(step ORDER BY due_at, place DESC) AS program FROM due GROUP BY tokens
) USING (tokens)
