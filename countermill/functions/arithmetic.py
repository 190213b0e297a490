"""Validate and evaluate arithmetic formulas stored in a column, one per row.

Supports binary ``+ - * /``, unary minus, parentheses and spaces. All helpers take and return SQL
strings so they can also be used in SQL function bodies. Formulas known before a job starts run
faster when compiled to dedicated expressions; see ``formulas``.
"""

# Operand patterns used by the formula notations.
INTEGER_PATTERN = r"\d{1,18}"
DECIMAL_PATTERN = r"\d+\.\d+"
NAME_PATTERN = r"\w+"
STATISTIC_PATTERN = rf"(MIN|MAX|AVG|SUM) *\( *Counter_({INTEGER_PATTERN}) *\)"


def clean_text(text_sql: str) -> str:
    """Build SQL to strip double quotes and surrounding spaces, common in hand-edited sheets."""
    return f"""trim(replace({text_sql}, '"', ''))"""


def is_arithmetic(formula_sql: str, *operand_patterns: str) -> str:
    """Build a SQL predicate for well-formed arithmetic whose operands match the given patterns."""
    term_pattern = rf"[-( ]*+(?:{'|'.join(operand_patterns)})[) ]*+"
    paren_depth = f"""aggregate(
        regexp_extract_all({formula_sql}, '[()]', 0),
        0,
        (depth, bracket) -> CASE WHEN bracket = '(' THEN depth + 1 WHEN depth > 0 THEN depth - 1 END
    )"""
    return rf"coalesce({formula_sql} RLIKE r'^{term_pattern}(?:[-+*/]{term_pattern})*+\z' AND {paren_depth} = 0, false)"


def tokens(formula_sql: str) -> str:
    """Build SQL to split a valid formula into an array of operands, operators and parentheses."""
    return f"regexp_extract_all({formula_sql}, r'{DECIMAL_PATTERN}|{NAME_PATTERN}|[^ ]', 0)"


def _build_stack_frame(total: str, term: str, pending_operator: str) -> str:
    return (
        f"named_struct('total', {total}, 'term', {term}, 'awaits', {pending_operator})"
    )


def _apply_operand(frame: str, operand: str) -> str:
    term = f"IF({frame}.awaits = '/', try_divide({frame}.term, {operand}), {frame}.term * {operand})"
    return _build_stack_frame(f"{frame}.total", term, "''")


def evaluate_tokens(tokens_sql: str, lookup_sql: str) -> str:
    """Build SQL that evaluates a tokenized formula to a double, or null on division by zero.

    ``lookup_sql`` is a SQL expression that resolves the name in ``token`` to its numeric value.

    The accumulator is a stack with one frame per nesting level, innermost first. Each frame holds
    the ``total`` of completed terms, the current ``term`` and any pending operator (``awaits``).
    """
    top_frame = "levels[0]"
    subtotal = f"({top_frame}.total + {top_frame}.term)"
    initial_frame = _build_stack_frame("0D", "1D", "'*'")
    negated_frame = _build_stack_frame(
        f"{top_frame}.total", f"-{top_frame}.term", f"{top_frame}.awaits"
    )
    next_term_frame = _build_stack_frame(subtotal, "IF(token = '-', -1D, 1D)", "'*'")
    next_factor_frame = _build_stack_frame(
        f"{top_frame}.total", f"{top_frame}.term", "token"
    )
    operand = f"IF(contains(token, '.'), CAST(token AS DOUBLE), {lookup_sql})"
    return f"""aggregate(
        {tokens_sql},
        array({initial_frame}),
        (levels, token) -> CASE token
            WHEN '(' THEN concat(array({initial_frame}), levels)
            WHEN ')' THEN concat(
                array({_apply_operand("levels[1]", subtotal)}), slice(levels, 3, size(levels))
            )
            ELSE concat(
                array(CASE
                    WHEN token = '-' AND {top_frame}.awaits != '' THEN {negated_frame}
                    WHEN token IN ('+', '-') THEN {next_term_frame}
                    WHEN token IN ('*', '/') THEN {next_factor_frame}
                    ELSE {_apply_operand(top_frame, operand)}
                END),
                slice(levels, 2, size(levels))
            )
        END,
        levels -> {subtotal}
    )"""
