"""Column contracts: declared names and types checked before a table is written.

Names compare case-insensitively, order does not matter and nullability is
ignored (Parquet reads every column back as nullable; NULLs are a data check).
A table is written only when every declared column is produced with its type
and nothing undeclared is produced; columns are then written in declared order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ContractViolation(ValueError):
    """A table does not match its declared columns."""


def parse_contract(text: str) -> list[tuple[str, str]]:
    """``"a string, b bigint"`` to ``[("a", "string"), ("b", "bigint")]``."""
    out = []
    for part in re.split(r",(?![^()]*\))", text):
        name, typ = part.strip().split(None, 1)
        out.append((name.lower(), typ.strip().lower()))
    return out


def compare_to_contract(df: DataFrame, contract: list[tuple[str, str]]) -> list[tuple[str, str | None, str | None, str]]:
    """(column, expected, actual, status) per declared or produced column."""
    actual = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
    expected = dict(contract)
    rows = []
    for name, typ in contract:
        got = actual.get(name)
        status = "missing" if got is None else ("ok" if got == typ else "type")
        rows.append((name, typ, got, status))
    for name, got in actual.items():
        if name not in expected:
            rows.append((name, None, got, "extra"))
    return rows


def enforce_contract(df: DataFrame, contract: list[tuple[str, str]], table: str = "table") -> DataFrame:
    """``df`` in contract order, or ContractViolation when it does not match."""
    bad = [r for r in compare_to_contract(df, contract) if r[3] != "ok"]
    if bad:
        raise ContractViolation(f"{table}: " + "; ".join(f"{c} {s} (want {e}, got {a})" for c, e, a, s in bad))
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select(*[F.col(by_lower[n]).alias(n) for n, _ in contract])


def contract_report(spark: SparkSession, tables: dict[str, tuple[DataFrame, list[tuple[str, str]]]]) -> DataFrame:
    """One row per table and column: table_name, column_name, expected_type, actual_type, status."""
    rows = []
    for table, (df, contract) in tables.items():
        for name, exp, act, status in compare_to_contract(df, contract):
            rows.append((table, name, exp, act, status))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, actual_type string, status string"
    )
