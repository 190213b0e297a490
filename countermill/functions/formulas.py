"""Translate sheet formulas into Spark SQL expressions.

Each formula is translated once, before its job starts. The expression reads one column per
``FormulaInput``, treats missing counters as 0, uses double precision and returns null on division
by zero. Only digits are copied from the sheet text into the generated SQL.

Two notations are supported:

* per minute: a bare integer is a counter id and a constant has a decimal point, as in
  ``100.0 * 6100102 / 6100101``.
* per window: every number is a constant and counters are written ``SUM(Counter_6100101)``.

Formulas may also use JavaScript's ternary, comparison, logical, remainder and exponentiation
operators and ``Math`` functions. True is 1, false is 0, and an undefined operand yields null.
"""

import re
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from countermill.functions.arithmetic import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    STATISTIC_PATTERN,
    evaluate_tokens,
)

# Spark's parser and optimizer are recursive, so longer arithmetic is evaluated iteratively.
_MAX_NESTED_TOKENS = 120
_MAX_REPEATED_CHARS = 60

_TOKEN_PATTERN = re.compile(
    rf"{STATISTIC_PATTERN}|{DECIMAL_PATTERN}|Math\.\w+|\w+|[=!]==?|[<>]=|&&|\|\||\*\*|[^ ]",
    re.ASCII,
)

# Binary operator -> (precedence, SQL template), lowest precedence first.
_BINARY_OPERATORS = {
    "||": (1, "IF({0} = 0D, {1}, {0})"),
    "&&": (2, "IF({0} != 0D, {1}, {0})"),
    "==": (3, "CAST({0} = {1} AS DOUBLE)"),
    "===": (3, "CAST({0} = {1} AS DOUBLE)"),
    "!=": (3, "CAST({0} != {1} AS DOUBLE)"),
    "!==": (3, "CAST({0} != {1} AS DOUBLE)"),
    "<": (4, "CAST({0} < {1} AS DOUBLE)"),
    "<=": (4, "CAST({0} <= {1} AS DOUBLE)"),
    ">": (4, "CAST({0} > {1} AS DOUBLE)"),
    ">=": (4, "CAST({0} >= {1} AS DOUBLE)"),
    "+": (5, "{0} + {1}"),
    "-": (5, "{0} - {1}"),
    "*": (6, "{0} * {1}"),
    "/": (6, "try_divide({0}, {1})"),
    "%": (6, "try_mod({0}, {1})"),
    "**": (7, "nanvl(pow({0}, {1}), NULL)"),
}
_RIGHT_ASSOCIATIVE_OPERATORS = {"||", "&&", "**"}
_UNARY_OPERATORS = {"-": "negative({0})", "+": "{0}", "!": "CAST({0} = 0D AS DOUBLE)"}
_UNARY_PRECEDENCE = 7

# Function name -> (arity, SQL template). None means two or more arguments, passed as an array.
_FUNCTIONS = {
    "Math.abs": (1, "abs({0})"),
    "Math.ceil": (1, "IF(abs({0}) < 1E18, CAST(ceil({0}) AS DOUBLE), {0})"),
    "Math.exp": (1, "exp({0})"),
    "Math.floor": (1, "IF(abs({0}) < 1E18, CAST(floor({0}) AS DOUBLE), {0})"),
    "Math.log": (1, "ln({0})"),
    "Math.log10": (1, "log10({0})"),
    "Math.max": (None, "IF(exists({0}, x -> x IS NULL), NULL, array_max({0}))"),
    "Math.min": (None, "IF(exists({0}, x -> x IS NULL), NULL, array_min({0}))"),
    "Math.pow": (2, "nanvl(pow({0}), NULL)"),
    "Math.round": (1, "IF(abs({0}) < 1E15, CAST(floor({0} + 0.5D) AS DOUBLE), {0})"),
    "Math.sqrt": (1, "nanvl(sqrt({0}), NULL)"),
}


class FormulaError(ValueError):
    """Raised when the text is not a valid formula in the requested notation."""


@dataclass(frozen=True, order=True)
class FormulaInput:
    """A reference to a counter's last value or one of its aggregate statistics."""

    counter_id: int
    statistic: str = "last"

    @property
    def column(self) -> str:
        return f"{self.statistic}_{self.counter_id}"


@dataclass(frozen=True)
class Formula:
    """A KPI definition compiled to Spark SQL."""

    kpi_id: int
    kpi_name: str | None
    sql: str
    inputs: frozenset[FormulaInput]

    @property
    def counter_ids(self) -> list[int]:
        return get_counter_ids([self])


def translate(
    kpi_id: int, kpi_name: str | None, text: str, per_window: bool = False
) -> Formula:
    """Translate cleaned formula text, raising ``FormulaError`` if it is invalid."""
    parser = _FormulaParser(text, per_window)
    try:
        sql = parser.formula()
    except RecursionError:
        raise FormulaError("brackets are nested too deeply") from None
    return Formula(kpi_id, kpi_name, sql, frozenset(parser.inputs))


def get_formula_inputs(formulas: Iterable[Formula]) -> list[FormulaInput]:
    """Return the sorted, distinct inputs referenced by the formulas."""
    return sorted(
        {formula_input for formula in formulas for formula_input in formula.inputs}
    )


def get_counter_ids(formulas: Iterable[Formula]) -> list[int]:
    """Return the sorted, distinct counter ids referenced by the formulas."""
    return sorted(
        {formula_input.counter_id for formula_input in get_formula_inputs(formulas)}
    )


def _bind_operand(value_sql: str, body_sql: str) -> str:
    """Build SQL that evaluates ``value_sql`` once and binds it to ``operand`` in ``body_sql``."""
    return f"transform(array({value_sql}), operand -> {body_sql})[0]"


def _fill_template(template: str, first_operand: str, *other_operands: str) -> str:
    """Fill a SQL template, binding a long repeated operand once to avoid exponential SQL growth."""
    if template.count("{0}") == 1 or len(first_operand) <= _MAX_REPEATED_CHARS:
        return template.format(first_operand, *other_operands)
    return _bind_operand(first_operand, template.format("operand", *other_operands))


class _FormulaParser:
    """Precedence-climbing parser that translates a single formula to SQL."""

    _END = "the end of the formula"

    def __init__(self, text: str, per_window: bool):
        self.tokens = deque(
            [*(match.group() for match in _TOKEN_PATTERN.finditer(text)), self._END]
        )
        self.per_window = per_window
        self.inputs: set[FormulaInput] = set()

    def formula(self) -> str:
        if len(self.tokens) > _MAX_NESTED_TOKENS and (sql := self._as_loop()):
            return sql
        return self._expression_before(self._END)

    def _as_loop(self) -> str | None:
        """Return constant-depth SQL for plain arithmetic, or ``None`` for any other input."""
        *tokens, _ = self.tokens
        leaves = [self._leaf(token) for token in tokens]
        # A single digit is always an operand, so "1" is a safe placeholder for any operand.
        normalized = "".join(
            "1" if leaf else token for token, leaf in zip(tokens, leaves)
        )
        depths = list(accumulate((char == "(") - (char == ")") for char in normalized))
        if (
            not re.fullmatch(r"[-(]*1\)*([-+*/][-(]*1\)*)*", normalized)
            or min(depths) < 0
            or depths[-1]
        ):
            return None
        inputs = sorted({leaf for leaf in leaves if isinstance(leaf, FormulaInput)})
        input_indices = {
            formula_input: str(index) for index, formula_input in enumerate(inputs)
        }
        encoded_tokens = " ".join(
            input_indices.get(leaf, leaf) or token
            for token, leaf in zip(tokens, leaves)
        )
        values_sql = (
            f"CAST(array({', '.join(map(self._read, inputs))}) AS ARRAY<DOUBLE>)"
        )
        return _bind_operand(
            values_sql,
            evaluate_tokens(f"split('{encoded_tokens}', ' ')", "operand[int(token)]"),
        )

    def _expression_before(self, terminator: str) -> str:
        sql = self._expression()
        self._expect(terminator)
        return sql

    def _expression(self) -> str:
        sql = self._operation(1)
        if not self._accept("?"):
            return sql
        then_sql = self._expression_before(":")
        else_sql = self._expression()
        return (
            f"CASE {sql} != 0D WHEN true THEN {then_sql} WHEN false THEN {else_sql} END"
        )

    def _operation(self, min_precedence: int) -> str:
        sql = self._operand()
        while (
            self.tokens[0] in _BINARY_OPERATORS
            and _BINARY_OPERATORS[self.tokens[0]][0] >= min_precedence
        ):
            operator = self.tokens.popleft()
            precedence, template = _BINARY_OPERATORS[operator]
            right_precedence = (
                precedence
                if operator in _RIGHT_ASSOCIATIVE_OPERATORS
                else precedence + 1
            )
            sql = _fill_template(template, sql, self._operation(right_precedence))
        return sql

    def _operand(self) -> str:
        token = self.tokens.popleft()
        if token == "(":
            return f"({self._expression_before(')')})"
        if token in _UNARY_OPERATORS:
            return _UNARY_OPERATORS[token].format(self._operation(_UNARY_PRECEDENCE))
        if token in _FUNCTIONS:
            return self._call(token)
        leaf = self._leaf(token)
        if leaf is None:
            raise FormulaError(f"expected a value but found {token}")
        return (
            self._read(leaf) if isinstance(leaf, FormulaInput) else f"double('{leaf}')"
        )

    def _leaf(self, token: str) -> FormulaInput | str | None:
        """Parse a token as a formula input or decimal literal; return ``None`` if it is neither."""
        if re.fullmatch(DECIMAL_PATTERN, token, re.ASCII):
            return token
        if re.fullmatch(INTEGER_PATTERN, token, re.ASCII):
            return f"{token}.0" if self.per_window else FormulaInput(int(token))
        statistic_match = re.fullmatch(STATISTIC_PATTERN, token, re.ASCII)
        if statistic_match and self.per_window:
            return FormulaInput(int(statistic_match[2]), statistic_match[1].lower())
        return None

    def _call(self, function_name: str) -> str:
        self._expect("(")
        arguments = [self._expression()]
        while self._accept(","):
            arguments.append(self._expression())
        self._expect(")")
        arity, template = _FUNCTIONS[function_name]
        arity_matches = (
            len(arguments) >= 2 if arity is None else len(arguments) == arity
        )
        if not arity_matches:
            raise FormulaError(
                f"{function_name} does not take {len(arguments)} arguments"
            )
        arguments_sql = ", ".join(arguments)
        return _fill_template(
            template, f"array({arguments_sql})" if arity is None else arguments_sql
        )

    def _read(self, formula_input: FormulaInput) -> str:
        self.inputs.add(formula_input)
        return f"coalesce({formula_input.column}, 0D)"

    def _accept(self, token: str) -> bool:
        matched = self.tokens[0] == token
        if matched:
            self.tokens.popleft()
        return matched

    def _expect(self, token: str) -> None:
        if not self._accept(token):
            raise FormulaError(f"expected {token} but found {self.tokens[0]}")
