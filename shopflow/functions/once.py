"""Evaluating expensive expressions once per row.

Catalyst pushes a filter below the projection that computes the columns it tests, inlining
their expressions; a JSON parse or a row of regular-expression checks then runs once in the
filter and again in the projection. Computing such columns inside a generator step (``inline``
of a one-element array) keeps the filter above it, so each expression runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_evaluated(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """``keep`` columns of ``df`` plus ``columns``, each evaluated exactly once per row."""
    struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(struct)))
