"""Analyses over the order event history (batch over the valid events)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.fields import utc_date
from shopflow.operators.joins import attach_scalar
from shopflow.streaming.messages import with_folded_status

DONE_STATUSES = ["SHIPPED", "COMPLETE", "CLOSED"]


def status_transition_counts(events: DataFrame) -> DataFrame:
    """How often an order's consecutive events go from one status to the next.

    The window is per order, so its size is one order's event count.
    """
    ev = with_folded_status(events)
    w = Window.partitionBy("order_id").orderBy("event_time", "msg_partition", "msg_offset")
    pairs = ev.select(F.lag("status").over(w).alias("from_status"),
                      F.col("status").alias("to_status"),
                      F.row_number().over(w).alias("_n")).where(F.col("_n") > 1)
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"))


def status_periods(events: DataFrame) -> DataFrame:
    """Each status an order was in, from ``start_time`` until ``end_time`` (null: still)."""
    order = Window.partitionBy("order_id").orderBy("event_time", "msg_partition", "msg_offset")
    return with_folded_status(events).select(
        "order_id", "status", F.col("event_time").alias("start_time"),
        F.lead("event_time").over(order).alias("end_time"))


def daily_backlog(periods: DataFrame) -> DataFrame:
    """Orders in each status at the end of each UTC day, from the first event to the last.

    A period adds an order on the day it starts and takes it away on the day it ends. Running
    totals over these few changes give the counts, so no order is repeated for every day it waits.
    """
    changes = periods.select("status", F.inline(F.array(
        F.struct(utc_date("start_time").alias("day"), F.lit(1).alias("change")),
        F.struct(utc_date("end_time").alias("day"), F.lit(-1).alias("change"))))
    ).where(F.col("day").isNotNull())
    per_day = changes.groupBy("status", "day").agg(F.sum("change").alias("change"))
    last = periods.agg(F.date_add(F.max(utc_date("start_time")), 1).alias("after_last"))
    # One row per status and day of change at most.
    days = Window.partitionBy("status").orderBy("day")
    totals = attach_scalar(per_day.select(
        "status", "day", F.sum("change").over(days).alias("orders"),
        F.lead("day").over(days).alias("next_day")), last)
    until = F.date_sub(F.coalesce("next_day", "after_last"), 1)
    return totals.where(F.col("orders") > 0).select(
        F.explode(F.sequence("day", until)).alias("day"), "status", "orders")


def order_fulfilment_time(events: DataFrame) -> DataFrame:
    """Hours from an order's first creation event to its first done event at or after it."""
    ev = with_folded_status(events)
    created = (ev.where(F.col("event_type") == "order_created")
               .groupBy("order_id").agg(F.min("event_time").alias("created_time")))
    done = ev.where((F.col("event_type") == "status_changed")
                    & F.col("status").isin(DONE_STATUSES)).select(
        "order_id", F.col("event_time").alias("t"))
    first_done = (created.join(done, "order_id")
                  .where(F.col("t") >= F.col("created_time"))
                  .groupBy("order_id", "created_time").agg(F.min("t").alias("done_time")))
    hours = (F.unix_micros("done_time") - F.unix_micros("created_time")) / 3.6e9
    return first_done.select("order_id", "created_time", "done_time",
                             hours.cast("double").alias("hours"))


def _events_sql() -> str:
    from shopflow.streaming.messages import VALID_EVENTS_SQL
    return VALID_EVENTS_SQL


STATUS_TRANSITION_COUNTS_SQL = (
    "WITH e AS (SELECT *, UPPER(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS s FROM ("
    + _events_sql() + ")),\n"
    "t AS (SELECT LAG(s) OVER w AS from_status, s AS to_status, ROW_NUMBER() OVER w AS n FROM e\n"
    "      WINDOW w AS (PARTITION BY order_id ORDER BY event_time, msg_partition, msg_offset))\n"
    "SELECT from_status, to_status, COUNT(*) AS transitions FROM t WHERE n > 1 GROUP BY 1, 2\n")

ORDER_FULFILMENT_TIME_SQL = (
    "WITH e AS (SELECT *, UPPER(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS s FROM ("
    + _events_sql() + ")),\n"
    "c AS (SELECT order_id, MIN(event_time) AS created_time FROM e\n"
    "      WHERE event_type = 'order_created' GROUP BY 1),\n"
    "d AS (SELECT c.order_id, c.created_time, MIN(e.event_time) AS done_time FROM c JOIN e\n"
    "      ON e.order_id = c.order_id AND e.event_type = 'status_changed'\n"
    "      AND e.s IN ('SHIPPED', 'COMPLETE', 'CLOSED') AND e.event_time >= c.created_time\n"
    "      GROUP BY 1, 2)\n"
    "SELECT order_id, created_time, done_time,\n"
    "       (epoch_us(done_time) - epoch_us(created_time)) / 3.6e9 AS hours FROM d\n")

ORDER_BACKLOG_DAILY_SQL = (
    "WITH p AS (SELECT UPPER(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status,\n"
    "      CAST(timezone('UTC', event_time) AS DATE) AS first_day,\n"
    "      CAST(timezone('UTC', LEAD(event_time) OVER w) AS DATE) AS next_day FROM ("
    + _events_sql() + ")\n"
    "      WINDOW w AS (PARTITION BY order_id ORDER BY event_time, msg_partition, msg_offset)),\n"
    "d AS (SELECT CAST(UNNEST(generate_series(MIN(first_day), MAX(first_day), INTERVAL 1 DAY))\n"
    "      AS DATE) AS day FROM p)\n"
    "SELECT day, status, COUNT(*) AS orders FROM d JOIN p\n"
    "ON first_day <= day AND (next_day IS NULL OR next_day > day) GROUP BY 1, 2\n")
