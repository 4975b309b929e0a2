"""Customers split into groups that buy alike (k-means on recency, frequency and money spent).

Spark sums up all customers in the cells of a grid, of which there are ``STEPS`` cubed at most. The
best of several groupings of these cells gives the first centres. They are then moved by passes
over the customers themselves, each a small aggregation, until the groups hardly improve.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.joins import attach_scalar

AXES = ["x", "y", "z"]
#: Grid cells along each axis, and groupings of the cells that are tried.
STEPS, TRIALS = 40, 16
#: Share of the total distance that a pass must save for another one to follow.
WORTHWHILE = 1e-4
#: A squared distance up to this is due to rounding.
ROUNDING = 1e-20


def scaled_points(customers: DataFrame) -> DataFrame:
    """Customers with logarithmic coordinates, scaled to mean 0 and standard deviation 1."""
    money = F.greatest(F.col("monetary").cast("double"), F.lit(0.0))
    raw = customers.withColumns({
        "x": F.log1p(F.col("recency_days").cast("double")),
        "y": F.log(F.col("frequency").cast("double")), "z": F.log1p(money)})
    spread = raw.agg(*[f(a).alias(f"{n}_{a}") for a in AXES for n, f in (
        ("mean", F.avg), ("sd", F.stddev_pop), ("least", F.min), ("most", F.max))])
    return attach_scalar(raw, spread).select(*customers.columns, *[
        F.when(F.col(f"least_{a}") == F.col(f"most_{a}"), 0.0).otherwise(
            F.try_divide(F.col(a) - F.col(f"mean_{a}"), F.col(f"sd_{a}"))).alias(a) for a in AXES])


def grid_cells(points: DataFrame) -> np.ndarray:
    """Mean point and number of customers of each grid cell that has any."""
    ends = points.agg(*[f(a).alias(f"{n}_{a}") for a in AXES
                        for n, f in (("low", F.min), ("high", F.max))])
    steps = [F.least(F.lit(STEPS - 1), F.floor(
        (F.col(a) - F.col(f"low_{a}")) * STEPS
        / F.greatest(F.col(f"high_{a}") - F.col(f"low_{a}"), F.lit(1e-9)))) for a in AXES]
    cells = attach_scalar(points, ends).groupBy(*steps).agg(
        *[F.avg(a).alias(a) for a in AXES], F.count(F.lit(1)).alias("n"))
    return np.array(cells.select(*AXES, "n").collect(), dtype=float).reshape(-1, 4)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def group_cells(cells: np.ndarray, k: int, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """One grouping of weighted points: its total distance and its centres."""
    points, weight = cells[:, :3], cells[:, 3]
    centres = points[[rng.choice(len(points), p=weight / weight.sum())]]
    while len(centres) < k:  # far points are likelier to become the next centre
        chance = squared_distances(points, centres).min(axis=1) * weight
        if not chance.any():
            break
        centres = np.vstack([centres, points[rng.choice(len(points), p=chance / chance.sum())]])
    total = np.inf
    while True:
        distance = squared_distances(points, centres)
        group, now = distance.argmin(axis=1), float((distance.min(axis=1) * weight).sum())
        if now >= total * (1 - 1e-6):
            return now, centres
        total = now
        size = np.bincount(group, weight, len(centres))
        sums = np.column_stack([np.bincount(group, weight * points[:, i], len(centres))
                                for i in range(3)])
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)


def nearest(centres: np.ndarray) -> Column:
    """``distance`` (squared) and number ``at`` of the nearest centre; the first, if equal."""
    return F.array_min(F.array(*[
        F.struct(sum((F.col(a) - F.lit(float(c))) * (F.col(a) - F.lit(float(c)))
                     for a, c in zip(AXES, centre)).alias("distance"), F.lit(i).alias("at"))
        for i, centre in enumerate(centres)]))


def move_centres(points: DataFrame, centres: np.ndarray, k: int) -> np.ndarray:
    """Move centres to the mean of their points while that helps.

    A group without points gets the point that lies farthest from its centre, so none stays empty
    while there are points that aren't centres.
    """
    total = np.inf
    while True:
        groups = points.select(*AXES, nearest(centres).alias("to")).groupBy("to.at").agg(
            *[F.avg(a).alias(a) for a in AXES], F.sum("to.distance").alias("total"),
            F.max(F.struct("to.distance", *AXES)).alias("farthest")).collect()
        now, farthest = sum(g.total for g in groups), max(g.farthest for g in groups)
        missing = len(groups) < k and farthest.distance > ROUNDING
        if not missing and now >= total * (1 - WORTHWHILE):
            return centres
        total = now
        centres = np.array([[g[a] for a in AXES] for g in sorted(groups, key=lambda g: g["at"])]
                           + [list(farthest[1:])] * missing)


def segment_customers(customers: DataFrame, k: int = 5) -> DataFrame:
    """``customers`` with their ``segment``, from 1 for the group that spends most on average.

    ``customers`` is read several times; pass a stored table. Customers with equal values share a
    segment. With fewer than ``k`` different customers, each kind is a segment.
    """
    points = scaled_points(customers)
    cells = grid_cells(points)
    if not len(cells):
        return customers.withColumn("segment", F.lit(1))
    rng = np.random.default_rng(1)
    _, centres = min((group_cells(cells, k, rng) for _ in range(TRIALS)), key=lambda found: found[0])
    placed = points.select(*customers.columns, nearest(move_centres(points, centres, k))["at"]
                           .alias("at"))
    order = Window.orderBy(F.col("spent").desc(), "at")  # one row per group
    numbers = placed.groupBy("at").agg(F.avg("monetary").alias("spent")).select(
        "at", F.row_number().over(order).alias("segment"))
    return placed.join(F.broadcast(numbers), "at").select(*customers.columns, "segment")
