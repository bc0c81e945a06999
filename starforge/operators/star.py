"""Star-schema reporting: dimension joins, rollups and running window measures.

Means are rounded half away from zero exactly: a mean is computed from its sum
and count in whole units of the target scale, so rounding never depends on a
binary floating-point intermediate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rounded_mean(total: Column, count: Column, scale: int, value_scale: int, as_type: str) -> Column:
    """round(total / count, scale), half away from zero, computed in integers.

    ``total`` is a sum carrying ``value_scale`` decimal places. NULL when
    ``count`` is 0 or ``total`` is NULL.
    """
    units = (total * F.lit(10 ** value_scale)).cast("decimal(38,0)")
    if scale >= value_scale:
        units = units * F.lit(10 ** (scale - value_scale))
    else:
        raise ValueError("scale below the value scale is not supported")
    n = count.cast("decimal(38,0)")
    a = F.abs(units) * 2 + n
    b = n * 2
    whole = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when(units < 0, -whole).otherwise(whole)
    value = (signed / F.lit(10 ** scale)).cast(as_type) if scale else signed.cast(as_type)
    return F.when(count > 0, value)


def rollup_sales(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sales measures over ROLLUP(keys), rolled-up keys NULL, plus ``rollup_level``
    (bit i set when key i, counted from the last, is rolled up)."""
    return _measures(joined.rollup(*keys).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.count("quantity").alias("__n_quantity"),
        F.sum("sales").alias("__sum_sales"),
        F.count("sales").alias("__n_sales"),
        F.grouping_id().alias("rollup_level"),
    ), keys)


def rollup_partial_sales(partial: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same from partial sums and counts: orders, quantity, n_quantity, sales and n_sales."""
    return _measures(partial.rollup(*keys).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.coalesce(F.sum("n_quantity"), F.lit(0)).alias("__n_quantity"),
        F.sum("sales").alias("__sum_sales"),
        F.coalesce(F.sum("n_sales"), F.lit(0)).alias("__n_sales"),
        F.grouping_id().alias("rollup_level"),
    ), keys)


def _measures(agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    return agg.select(
        *keys,
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        rounded_mean(F.col("total_quantity"), F.col("__n_quantity"), 1, 0, "double").alias("avg_quantity_per_order"),
        F.col("__sum_sales").cast("decimal(38,2)").alias("total_sales"),
        rounded_mean(F.col("__sum_sales"), F.col("__n_sales"), 2, 2, "decimal(38,2)").alias("average_sales_per_order"),
        F.col("rollup_level").cast("int").alias("rollup_level"),
    )


def running_sum(col: str, w: Window) -> Column:
    return F.sum(col).over(w).cast("decimal(38,2)")


def running_mean(col: str, w: Window, scale: int = 2) -> Column:
    return rounded_mean(F.sum(col).over(w), F.count(col).over(w), scale, scale, "decimal(38,2)")
