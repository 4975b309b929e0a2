"""Exact money arithmetic: decimal sums widened to DECIMAL(38,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.schemas import MONEY_SUM


def money_sum(col: str | Column) -> Column:
    """Exact sum of a DECIMAL(18,2) column; nulls add nothing, all-null gives null."""
    return F.sum(col).cast(MONEY_SUM)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)
