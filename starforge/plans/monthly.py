"""Figures of the order fact kept per order month.

Each function turns fact rows into few rows per month. They are stored when a report
first needs them, and reports over all time add them up instead of reading the fact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.plans.fact_audit import month_failures, order_counts


def month_of_fact() -> Column:
    """yyyymm of the order date; NULL without one."""
    return F.floor(F.col("order_date_id") / 100).cast("int")


def day(date_id: str) -> Column:
    """The date of a yyyymmdd key."""
    return F.expr(f"make_date({date_id} div 10000, {date_id} div 100 % 100, {date_id} % 100)")


def product_sales(fact: DataFrame) -> DataFrame:
    """Per month and product key, the sums and counts that means and totals of sales are made of."""
    return fact.groupBy(month_of_fact().alias("month"), "prod_surr_id").agg(
        F.count("order_id").alias("orders"), F.sum("quantity").alias("quantity"), F.count("quantity").alias("n_quantity"),
        F.sum("sales").cast("decimal(38,2)").alias("sales"), F.count("sales").alias("n_sales"),
    )


def customer_sales(fact: DataFrame) -> DataFrame:
    """Per month and customer, the sales of rows that have both."""
    return fact.where(F.col("customer_id").isNotNull() & F.col("order_date_id").isNotNull()).groupBy(
        month_of_fact().alias("month"), "customer_id").agg(F.sum("sales").cast("decimal(38,2)").alias("sales"))


def month_figures(fact: DataFrame) -> DataFrame:
    """Per month, the key figures that do not depend on other months."""
    profit = F.col("sales") * (1 - F.col("cost_percent"))
    days = F.datediff(day("ship_date_id"), day("order_date_id"))
    return fact.where(F.col("order_date_id").isNotNull()).groupBy(month_of_fact().alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").alias("quantity"), F.sum("sales").cast("decimal(38,2)").alias("sales"),
        F.sum(profit).cast("decimal(38,4)").alias("gross_profit"), F.sum(days).alias("days_to_ship"), F.count(days).alias("shipped"),
    )


def _with_month(figures: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    return lambda fact: figures(fact.withColumn("month", month_of_fact()))


FIGURES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "product_sales": product_sales, "customer_sales": customer_sales, "month_figures": month_figures,
    "month_failures": _with_month(month_failures), "order_counts": _with_month(order_counts),
}
