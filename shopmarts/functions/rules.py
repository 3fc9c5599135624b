"""Compile ordered rule lists into one Spark ``Column``.

Rules are configuration, not code: an ordered list of ``LIKE`` patterns and the
label each one assigns. The first matching rule wins, as in a SQL ``CASE``.
The compiled expression is a single ``CASE WHEN`` chain that Catalyst
simplifies (exact, prefix and suffix patterns become string comparisons) and
that runs inside whole-stage codegen.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, str]


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(value, rules: Sequence[Rule], default: str | None) -> Column:
    """Label of the first ``(pattern, label)`` whose ``LIKE`` pattern matches ``value``.

    ``value`` is a column name, a SQL expression or a Column. Matching is
    case-sensitive; ``%`` is any text and ``_`` any one character. A NULL
    value matches nothing and gets ``default``.
    """
    return first_match_multi([(value, rules)], default)


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _sql_literal(text: str | None) -> str | None:
    """A SQL string literal for text without quotes or backslashes (None when escaping is needed)."""
    if text is None:
        return "NULL"
    if "'" in text or "\\" in text:
        return None
    return f"'{text}'"


def _sql_case(groups: list[tuple[object, Sequence[Rule]]], default: str | None) -> Column | None:
    """The whole rule list as one SQL ``CASE`` (one call to build, however many rules).

    Values must be given as column names or SQL expressions; returns None when
    a value is a Column or a pattern or label would need escaping, so the
    caller builds the same chain from Column calls instead.
    """
    branches = []
    for value, rules in groups:
        if not isinstance(value, str):
            return None
        target = f"`{value}`" if _IDENTIFIER.match(value) else value
        for pattern, label in rules:
            p, l = _sql_literal(pattern), _sql_literal(label)
            if p is None or l is None or pattern is None:
                return None
            branches.append(f"WHEN {target} LIKE {p} THEN {l}")
    fallback = _sql_literal(default)
    if fallback is None:
        return None
    if not branches:
        return F.expr(fallback)
    return F.expr(f"CASE {' '.join(branches)} ELSE {fallback} END")


def first_match_multi(groups: Iterable[tuple[object, Sequence[Rule]]], default: str | None) -> Column:
    """Several rule lists over different values, tried in order as one chain.

    A value is a column name, a SQL expression (string) or a Column.
    """
    groups = list(groups)
    case = _sql_case(groups, default)
    if case is not None:
        return case
    expr = None
    for value, rules in groups:
        col = _as_col(value) if not isinstance(value, str) or _IDENTIFIER.match(value) else F.expr(value)
        for pattern, label in rules:
            cond = col.like(pattern)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def any_match(value, patterns: Sequence[str]) -> Column:
    """True when ``value`` matches any of the ``LIKE`` patterns (NULL for a NULL value)."""
    col = _as_col(value)
    result = None
    for p in patterns:
        result = col.like(p) if result is None else (result | col.like(p))
    return result if result is not None else F.lit(False)


def lookup_value(value, mapping: Mapping[str, str], default: str | None) -> Column:
    """Switch on equality through a literal map; unmatched and NULL values take ``default``."""
    if not mapping:
        return F.lit(default)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    col = _as_col(value)
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(default))
