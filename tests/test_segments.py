"""Customer segments: close to the best grouping that many plain attempts find."""

import math
from decimal import Decimal

import numpy as np
import pytest

from shopflow.jobs import analytics
from shopflow.plans.segments import segment_customers

from helpers import scale_dir

SCHEMA = "customer_id long, recency_days int, frequency long, monetary decimal(38,2)"


def points_of(found):
    raw = np.array([[math.log(1 + r.recency_days), math.log(r.frequency),
                     math.log(1 + max(0.0, float(r.monetary)))] for r in found])
    sd = raw.std(axis=0)
    return np.where(np.ptp(raw, axis=0) == 0, 0, (raw - raw.mean(axis=0)) / np.where(sd == 0, 1, sd))


def total_of(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum()
               for g in set(groups.tolist()))


def plain_best(points, tries=60):
    rng, best = np.random.default_rng(5), np.inf
    kinds = np.unique(points, axis=0)
    for _ in range(tries):
        centres = kinds[rng.choice(len(kinds), min(5, len(kinds)), replace=False)]
        for _ in range(40):
            groups = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[groups == g].mean(axis=0) if (groups == g).any() else c
                                for g, c in enumerate(centres)])
        best = min(best, total_of(points, groups))
    return best


def check(found):
    points, groups = points_of(found), np.array([r.segment for r in found])
    different = len(np.unique(points, axis=0))
    assert set(groups.tolist()) == set(range(1, min(5, different) + 1))
    assert total_of(points, groups) <= 1.05 * plain_best(points) + 1e-9
    spent = [np.mean([float(r.monetary) for r in found if r.segment == g]) for g in sorted(set(groups))]
    assert spent == sorted(spent, reverse=True)
    kinds = {}
    for r in found:
        assert kinds.setdefault((r.recency_days, r.frequency, r.monetary), r.segment) == r.segment


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_segments_of_the_shop(spark, data_dir, scale):
    found = analytics.segment_customers(spark, scale_dir(data_dir, scale)).collect()
    assert len(found) == analytics.customer_recency_frequency_monetary(
        spark, scale_dir(data_dir, scale)).count()
    check(found)


@pytest.mark.parametrize("kinds", [
    [(1, 1, 5)], [(1, 1, 5), (9, 1, -3), (9, 1, 0)],
    # Six kinds of customer, five of them close together and one far away.
    [(1, 1, 5), (1, 1, 6), (1, 1, 7), (1, 2, 5), (2, 1, 5), (300, 10 ** 6, 10 ** 9)]])
def test_few_kinds_of_customer(spark, kinds):
    rows = [(i, *k[:2], Decimal(k[2])) for i, k in enumerate(kinds * 7)]
    check(segment_customers(spark.createDataFrame(rows, SCHEMA)).collect())


def test_no_customers(spark):
    assert segment_customers(spark.createDataFrame([], SCHEMA)).count() == 0
