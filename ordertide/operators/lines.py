"""Order lines: exploding the ``items`` array, or totalling it in place.

Reports at order grain never need the exploded lines: the line totals are
computed inside each order row with higher-order array functions, which keeps
the row count (and the shuffle that follows) at order grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.money import LINE_AMOUNT, line_amount


def _zero() -> Column:
    return F.lit(0).cast(LINE_AMOUNT)


def explode_lines(orders: DataFrame, items_col: str = "items", keep=None) -> DataFrame:
    """One row per item with ``line_pos`` (0-based), item fields and ``line_amount``.

    Null or empty arrays give no rows.  ``keep`` lists the order columns to
    carry; by default all columns but the array.
    """
    keep = [c for c in orders.columns if c != items_col] if keep is None else list(keep)
    exploded = orders.select(*keep, F.posexplode(items_col).alias("line_pos", "_item"))
    return exploded.select(
        *keep,
        F.col("line_pos").cast("int").alias("line_pos"),
        F.col("_item.item_id").alias("item_id"),
        F.col("_item.qty").alias("qty"),
        F.col("_item.unit_price").alias("unit_price"),
        line_amount("_item.qty", "_item.unit_price").alias("line_amount"),
    )


def _amounts(items: Column) -> Column:
    return F.filter(F.transform(items, lambda x: line_amount(x["qty"], x["unit_price"])), lambda a: a.isNotNull())


def lines_revenue(items_col: str = "items") -> Column:
    """Sum of qty x unit_price over the lines, nulls skipped; null if no line has an amount."""
    amounts = _amounts(F.col(items_col))
    total = F.aggregate(amounts, _zero(), lambda acc, a: (acc + a).cast(LINE_AMOUNT))
    return F.when(F.size(amounts) > 0, total).otherwise(F.lit(None).cast(LINE_AMOUNT))


def lines_total(items_col: str = "items") -> Column:
    """Like :func:`lines_revenue`, but 0 for orders whose lines carry no amount."""
    amounts = _amounts(F.col(items_col))
    return F.coalesce(F.aggregate(amounts, _zero(), lambda acc, a: (acc + a).cast(LINE_AMOUNT)), _zero())


def lines_units(items_col: str = "items") -> Column:
    """Sum of qty over the lines, nulls skipped; null if there is none."""
    qtys = F.filter(F.transform(F.col(items_col), lambda x: x["qty"].cast("long")), lambda q: q.isNotNull())
    total = F.aggregate(qtys, F.lit(0).cast("long"), lambda acc, q: acc + q)
    return F.when(F.size(qtys) > 0, total).otherwise(F.lit(None).cast("long"))


def line_count(items_col: str = "items") -> Column:
    """Number of lines; 0 for null or empty arrays."""
    return F.greatest(F.coalesce(F.size(F.col(items_col)), F.lit(0)), F.lit(0)).cast("long")


def has_lines(items_col: str = "items") -> Column:
    return F.coalesce(F.size(F.col(items_col)) > 0, F.lit(False))
