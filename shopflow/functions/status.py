"""Folding order status text: surrounding white space removed, upper case, empty as null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The statuses an order goes through, as stored by the shop.
STATUSES = ["CANCELED", "CLOSED", "COMPLETE", "FRAUD_SUSPECTED", "ON_HOLD", "PAYMENT_REVIEW",
            "PENDING", "PENDING_PAYMENT", "PROCESSING", "SHIPPED"]


def normalize_status(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    folded = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(folded == "", F.lit(None)).otherwise(folded)
