import datetime as dt

import numpy as np
import pytest

from shopflow.jobs.analytics import forecast_department_revenue
from shopflow.plans import forecast as f

from helpers import scale_dir

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecasts_are_no_worse_than_the_plain_mean(spark, data_dir, scale):
    folder = scale_dir(data_dir, scale)
    got = forecast_department_revenue(spark, folder).collect()
    names = ["retail_orders", "order_items", "products", "categories", "departments"]
    daily = {(r.department_id, r.day): float(r.revenue) for r in f.department_daily_revenue(
        *(spark.read.parquet(f"{folder}/{n}.parquet") for n in names)).collect()}
    last = max(day for _, day in daily)
    departments = {d for d, _ in daily}
    assert {(r.department_id, r.day) for r in got} == {
        (d, last + n * DAY) for d in departments for n in range(-27, 29)} and len(got) == len(
        departments) * 56
    own = mean = 0.0
    for row in got:
        assert row.forecast >= 0 and (row.actual is None) == (row.day > last)
        if row.day <= last:
            actual = daily.get((row.department_id, row.day), 0.0)
            assert float(row.actual) == pytest.approx(actual)
            level = sum(daily.get((row.department_id, last - n * DAY), 0.0)
                        for n in range(28, 112)) / 84
            own, mean = own + abs(row.forecast - actual), mean + abs(level - actual)
    assert own <= 1.1 * mean


def made_up(spark, later):
    start = dt.date(2024, 1, 1)
    values = [(1, start + n * DAY, 100 + 50 * (n % 7 == 5) + (later if n >= 172 else 0))
              for n in range(200) if n % 11] + [(2, start + 199 * DAY, 7)]
    return spark.createDataFrame(values, "department_id long, day date, revenue int").selectExpr(
        "department_id", "day", "cast(revenue as decimal(38,2)) revenue")


def test_later_revenue_leaves_the_test_forecasts_unchanged(spark):
    def tested(later):
        rows = f.forecast_department_revenue(made_up(spark, later)).collect()
        return sorted((r.department_id, r.day, r.forecast) for r in rows if r.actual is not None)
    assert tested(0) == tested(5000)
    assert f.forecast_department_revenue(made_up(spark, 0).limit(0)).count() == 0


def test_a_weekly_pattern_is_found():
    days = np.arange(700)
    values = np.where(days % 7 == 3, 500.0, 100.0)
    want = np.where(np.arange(700, 728) % 7 == 3, 500.0, 100.0)
    assert np.abs(f.forecast(values) - want).mean() < 40
    assert np.abs(values.mean() - want).mean() > 90
