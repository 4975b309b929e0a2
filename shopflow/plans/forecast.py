"""Forecasts of each department's daily revenue.

Spark reduces all item lines to one row per department and day; each department's series, which
has as many rows as there are days, is then fitted in a task of its own. A model is a level (mean,
median, or a mean that favours recent days) with or without a profile of the weekdays. Each is
tried on the last windows of the known past, and the plain mean stays unless another one was
clearly better there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.fields import calendar_date
from shopflow.functions.money import money_sum, zero_money
from shopflow.operators.joins import attach_scalar, product_dimension

HORIZON = 28
#: Days that a level is taken from, and past windows that models are tried on.
FIT_DAYS, TRIALS = 84, 4
#: Share of the plain mean's error that another model must save to be preferred.
CLEARLY = 0.03


def department_daily_revenue(orders: DataFrame, items: DataFrame, products: DataFrame,
                             categories: DataFrame, departments: DataFrame) -> DataFrame:
    """``department_id, day, revenue`` for days with lines of dated orders."""
    dim = product_dimension(products, categories, departments).where(
        F.col("department_id").isNotNull()).select("product_id", "department_id")
    dated = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", calendar_date("order_date").alias("day"))
    lines = items.groupBy("order_id", "product_id").agg(F.sum("subtotal").alias("subtotal"))
    return lines.join(dated, "order_id").join(dim, "product_id").groupBy(
        "department_id", "day").agg(F.coalesce(money_sum("subtotal"), zero_money())
                                    .cast("decimal(38,2)").alias("revenue"))


def recent_mean(values: np.ndarray) -> float:
    weights = 0.5 ** (np.arange(len(values))[::-1] / 21)
    return float((values * weights).sum() / weights.sum())


LEVELS: list[Callable[[np.ndarray], float]] = [np.mean, np.median, recent_mean]


def project(values: np.ndarray, level: Callable[[np.ndarray], float], weekly: bool) -> np.ndarray:
    """The next ``HORIZON`` days after ``values``."""
    known = values[-FIT_DAYS:]
    base = level(known)
    if not weekly or not known.any():
        return np.full(HORIZON, max(0.0, base))
    day = (np.arange(len(known)) - len(known)) % 7
    # Weekdays with few observations stay near the level: as if four more had been average.
    profile = [(known[day == d].sum() + 4 * known.mean()) / ((day == d).sum() + 4) / known.mean()
               for d in range(7)]
    return np.maximum(0.0, base * np.array([profile[d % 7] for d in range(HORIZON)]))


def forecast(values: np.ndarray) -> np.ndarray:
    """The next ``HORIZON`` days by the model that did best on the last windows of ``values``."""
    models = [(level, weekly) for weekly in (False, True) for level in LEVELS]
    ends = [len(values) - HORIZON * n for n in range(1, TRIALS + 1)]
    ends = [end for end in ends if end >= FIT_DAYS]
    errors = [sum(np.abs(project(values[:end], *model) - values[end:end + HORIZON]).sum()
                  for end in ends) for model in models]
    best = int(np.argmin(errors))
    return project(values, *models[best if errors[best] < (1 - CLEARLY) * errors[0] else 0])


def forecast_department_revenue(daily: DataFrame) -> DataFrame:
    """Per department and day, forecasts for four weeks and a test on the last four.

    The test forecasts are made from days before the test alone. ``actual`` is null for days to
    come. Days without lines count as 0.00.
    """
    span = daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = rows.first_day.iloc[0], rows.last_day.iloc[0]
        days = pd.date_range(min(first, last - pd.Timedelta(days=HORIZON - 1)), last)
        values = pd.Series(rows.revenue.to_numpy(float), pd.DatetimeIndex(rows.day)).reindex(
            days, fill_value=0.0).to_numpy()
        before = values[:-HORIZON] if len(values) > HORIZON else np.zeros(1)
        return pd.DataFrame({
            "department_id": rows.department_id.iloc[0],
            "day": pd.date_range(last - pd.Timedelta(days=HORIZON - 1), periods=2 * HORIZON).date,
            "forecast": np.concatenate([forecast(before), forecast(values)]),
            "known": [True] * HORIZON + [False] * HORIZON})

    dates = [F.col(c).cast("timestamp_ntz").alias(c) for c in ("day", "first_day", "last_day")]
    found = attach_scalar(daily, span).select(
        "department_id", F.col("revenue").cast("double").alias("revenue"), *dates).groupBy(
        "department_id").applyInPandas(
        run, "department_id long, day date, forecast double, known boolean")
    return found.join(daily, ["department_id", "day"], "left").select(
        "department_id", "day", "forecast",
        F.when(F.col("known"), F.coalesce("revenue", zero_money())).cast("decimal(38,2)")
        .alias("actual"))
