"""Shop-order pricing: totals, final amounts after a discount amount, large-order flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.dates import date_parts, parse_date
from tablekit.functions.scalar import recode
from tablekit.functions.text import join_strings

LARGE_ORDER_THRESHOLD = 1000
ORDER_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")
STATUS_CODES = {"F": 1, "O": 2, "P": 3}


def order_details(orders: DataFrame) -> DataFrame:
    """Add ``full_name``, ``order_date`` with its year and month, and ``status_code`` to
    orders with first_name, last_name, order_date_text and status. A missing name part,
    an unknown date form or an unknown status gives NULL."""
    named = orders.withColumns({
        "full_name": join_strings(" ", "first_name", "last_name"),
        "order_date": parse_date("order_date_text", ORDER_DATE_FORMATS),
        "status_code": recode("status", STATUS_CODES)})
    return date_parts(named, "order_date", "order_")


def price_orders(orders: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``total = price * quantity``; ``final = total - discount`` where the discount is
    an amount, not a rate (NULL discount gives NULL final); ``big_order`` is 'YES'
    when final is strictly above ``threshold``, else 'NO'. Columns in ``keep`` are
    carried through, followed by product, total, final and big_order."""
    total = F.col("price").cast("double") * F.col("quantity").cast("double")
    final = total - F.col("discount").cast("double")
    return orders.select(
        *keep, "product", total.alias("total"), final.alias("final"),
        F.when(final > threshold, F.lit("YES")).otherwise(F.lit("NO")).alias("big_order"))
