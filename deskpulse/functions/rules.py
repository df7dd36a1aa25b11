"""Ordered-rule classifiers built as one CASE WHEN chain.

Rules are data (sequences of pairs); the builders turn them into a single
JVM-side expression, so classification stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(branches: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... ELSE default END; first true condition wins."""
    expr = None
    for condition, value in branches:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(condition, value_col) if expr is None else expr.when(condition, value_col)
    default_col = default if isinstance(default, Column) else F.lit(default)
    if expr is None:
        return default_col
    return expr.otherwise(default_col)


def substring_class(
    text: Column,
    rules: Iterable[tuple[str, str]],
    default: str | None,
    null_value: str | None = None,
) -> Column:
    """Class of ``text`` by the first rule whose pattern is a substring (case-sensitive)."""
    branches: list[tuple[Column, object]] = [(text.isNull(), null_value)]
    branches += [(text.contains(pattern), label) for pattern, label in rules]
    return first_match(branches, default)


def exact_label(text: Column, mapping: Iterable[tuple[object, str]], default: object = None) -> Column:
    """Label of ``text`` by exact equality against ``mapping``; ``default`` otherwise."""
    return first_match(((text == F.lit(key), label) for key, label in mapping), default)
