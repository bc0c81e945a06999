"""Data-quality checks.

A check returns its violations and passes when there are none. ``audit`` runs a
table's checks together: every row-level check (not_null, accepted_values,
positive_value, custom predicates) becomes one ``count_if`` in a single
aggregate, so one scan answers all of them; each unique check is one grouped
count of repeated values. Only the per-check failure counts leave the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    kind: str  # not_null, unique, accepted_values, positive_value, predicate
    column: str
    values: tuple = field(default=())
    predicate: Column | None = None
    table: str | None = None


def not_null(col: str, table: str | None = None) -> Check:
    return Check("not_null", col, table=table)


def unique(col: str, table: str | None = None) -> Check:
    return Check("unique", col, table=table)


def accepted_values(col: str, values: Sequence[str], table: str | None = None) -> Check:
    return Check("accepted_values", col, tuple(values), table=table)


def positive_value(col: str, table: str | None = None) -> Check:
    return Check("positive_value", col, table=table)


def violation_condition(check: Check) -> Column:
    """Row-level condition that marks a violating row."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(*check.values)
    if check.kind == "positive_value":
        return c.isNotNull() & (c <= 0)
    if check.kind == "predicate":
        return F.coalesce(check.predicate, F.lit(False))
    raise ValueError(f"{check.kind} is not a row-level check")


# Violating rows of a single check.
def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """Repeated non-NULL values with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where("count > 1")


def accepted_values_violations(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    return df.where(violation_condition(accepted_values(col, values))).groupBy(col).count()


def positive_value_violations(df: DataFrame, col: str) -> DataFrame:
    return df.where(violation_condition(positive_value(col)))


def relationship_violations(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with a non-NULL key that finds no parent row."""
    keys = parent.select(F.col(parent_key).alias("__parent_key")).distinct()
    return child.where(child_key.isNotNull()).join(keys, child_key == F.col("__parent_key"), "left_anti")


def audit(df: DataFrame, checks: Sequence[Check], with_table: bool = False) -> DataFrame:
    """One row per check: [table_name,] check_name, column_name, failures, passed."""
    parts: list[DataFrame] = []
    row_checks = [c for c in checks if c.kind != "unique"]
    if row_checks:
        counts = df.agg(*[F.count_if(violation_condition(c)).alias(f"__c{i}") for i, c in enumerate(row_checks)])
        entries = [
            F.struct(
                F.lit(c.table).cast("string").alias("table_name"),
                F.lit(c.kind).alias("check_name"),
                F.lit(c.column).alias("column_name"),
                F.col(f"__c{i}").cast("bigint").alias("failures"),
            )
            for i, c in enumerate(row_checks)
        ]
        parts.append(counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*"))
    for c in checks:
        if c.kind == "unique":
            repeated = unique_violations(df, c.column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
            parts.append(
                repeated.select(
                    F.lit(c.table).cast("string").alias("table_name"),
                    F.lit("unique").alias("check_name"),
                    F.lit(c.column).alias("column_name"),
                    "failures",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("passed", F.col("failures") == 0)
    return out if with_table else out.drop("table_name")


def all_passed(report: DataFrame) -> bool:
    """True when every check of an audit report passed (one small aggregate)."""
    return report.where(~F.col("passed")).limit(1).count() == 0


def freshness(df: DataFrame, col: str, as_of, warn_after_seconds: int = 86400) -> DataFrame:
    """One row: newest value of ``col``, its age in whole seconds at ``as_of``, and
    'warn' when older than the threshold (or missing), else 'pass'."""
    newest = df.agg(F.max(col).alias("max_updated_at"))
    as_of_col = F.lit(as_of).cast("timestamp_ntz") if isinstance(as_of, str) else as_of
    # Whole seconds on zone-less timestamps: no session time zone, no daylight-saving shift.
    age_s = F.timestamp_diff("SECOND", F.col("max_updated_at"), as_of_col).cast("bigint")
    return newest.select(
        "max_updated_at",
        age_s.alias("age_seconds"),
        F.when(age_s.isNull() | (age_s > warn_after_seconds), "warn").otherwise("pass").alias("status"),
    )


def diff_rows(actual: DataFrame, expected: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Two-way bag difference: side 'missing' for rows more often in expected,
    'unexpected' for rows more often in actual, one row per surplus copy."""
    sides = actual.select(*columns, F.lit(1).alias("__n")).union(expected.select(*columns, F.lit(-1).alias("__n")))
    surplus = sides.groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n <> 0")
    side = F.when(F.col("__n") > 0, "unexpected").otherwise("missing").alias("side")
    copies = surplus.select(side, *columns, F.explode(F.sequence(F.lit(1), F.abs("__n"))).alias("__copy"))
    return copies.drop("__copy")


def audit_by(df: DataFrame, group: str, checks: Sequence[Check]) -> DataFrame:
    """Failures per value of the column ``group``: group, check_name, column_name, failures.

    Values of unique checks are compared within a group only.
    """
    row_checks = [c for c in checks if c.kind != "unique"]
    counts = df.groupBy(group).agg(*[F.count_if(violation_condition(c)).alias(f"__c{i}") for i, c in enumerate(row_checks)])
    entry = lambda c, failures: F.struct(F.lit(c.kind).alias("check_name"), F.lit(c.column).alias("column_name"), failures.alias("failures"))
    found = counts.select(group, F.explode(F.array(*[entry(c, F.col(f"__c{i}")) for i, c in enumerate(row_checks)])).alias("r"))
    for check in checks:
        if check.kind == "unique":
            values = df.where(F.col(check.column).isNotNull()).groupBy(group, check.column).count()
            repeated = values.groupBy(group).agg(F.count_if(F.col("count") > 1).alias("n"))
            found = found.unionByName(repeated.select(group, entry(check, F.col("n")).alias("r")))
    return found.select(group, "r.*")
