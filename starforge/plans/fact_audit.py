"""The declared checks of the order fact, and their failures kept per order month.

A row-level check fails per row, and the fact key holds the order date, so both
are counted within a month and added up. An order number may stand in several
months: its rows are counted per month, and the counts of all months tell
whether it is unique. An audit after a run thus reads no fact rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.quality import Check, audit_by, not_null, positive_value, unique

FACT_NOT_NULL = [
    "fct_primary_key", "cust_surr_id", "order_id", "order_date_id", "ship_date_id", "ship_mode", "emp_id",
    "location_surr_id", "prod_surr_id", "sales", "quantity", "cost_percent", "updated_at",
]
_WITHIN_MONTH = [not_null(c) for c in FACT_NOT_NULL] + [unique("fct_primary_key"), positive_value("sales"), positive_value("quantity")]


def fact_checks() -> list[Check]:
    """The order fact's declared checks (17)."""
    return (
        [not_null(c) for c in FACT_NOT_NULL]
        + [unique("fct_primary_key"), unique("order_id")]
        + [positive_value("sales"), positive_value("quantity")]
    )


def month_failures(fact: DataFrame) -> DataFrame:
    """Failures per month of all checks but the unique order number: month, check_name, column_name, failures."""
    return audit_by(fact, "month", _WITHIN_MONTH)


def order_counts(fact: DataFrame) -> DataFrame:
    """Fact rows of each order number per month."""
    return fact.where(F.col("order_id").isNotNull()).groupBy("month", "order_id").agg(F.count("*").alias("n"))


def stored_audit(figures: Callable[[str], DataFrame]) -> DataFrame:
    """One row per check of the whole fact, as ``quality.audit`` gives it, from stored figures by name."""
    failures = figures("month_failures").groupBy("check_name", "column_name").agg(F.sum("failures").alias("failures"))
    rows = figures("order_counts").groupBy("order_id").agg(F.sum("n").alias("n"))
    repeated = rows.agg(F.count_if(F.col("n") > 1).alias("failures")).select(
        F.lit("unique").alias("check_name"), F.lit("order_id").alias("column_name"), "failures")
    # Without any fact row there are no stored failures, and every check passes.
    declared = failures.sparkSession.createDataFrame([(c.kind, c.column) for c in fact_checks()], "check_name string, column_name string")
    found = declared.join(F.broadcast(failures.unionByName(repeated)), ["check_name", "column_name"], "left")
    count = F.coalesce("failures", F.lit(0)).cast("long")
    return found.select("check_name", "column_name", count.alias("failures"), (count == 0).alias("passed"))
