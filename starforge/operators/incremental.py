"""Keyed incremental loads.

An incremental load keeps only incoming rows at or after the target's
high-water mark, deletes target rows whose key occurs among them and appends
them. It never deletes anything else, so late rows older than the mark are
missed until a full rebuild. The target schema is frozen: incoming rows whose
columns or types differ fail the load before anything is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SchemaDrift(ValueError):
    """Incoming columns or types differ from the stored table."""


def schema_pairs(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in df.schema.fields]


def assert_same_schema(incoming: DataFrame, stored: DataFrame) -> None:
    a, b = schema_pairs(incoming), schema_pairs(stored)
    if sorted(a) != sorted(b):
        raise SchemaDrift(f"incoming schema {a} differs from stored {b}")


def since_high_water(df: DataFrame, col: str, mark) -> DataFrame:
    """Rows with ``col >= mark``; NULL never passes."""
    return df.where(F.col(col) >= F.lit(mark))


def incremental_merge(prev: DataFrame, delta: DataFrame, keys: Sequence[str], recent: Column | None = None) -> DataFrame:
    """Target rows whose key is not in ``delta``, plus all of ``delta``.

    The anti-join reads only the delta's keys; adaptive execution broadcasts
    them when the increment is small, so the target is not shuffled. Where only
    ``recent`` target rows can share a key with ``delta``, the others pass through
    uncompared.
    """
    assert_same_schema(delta, prev)
    drop = delta.select(*keys).distinct()
    compared = prev if recent is None else prev.where(recent)
    merged = compared.join(drop, list(keys), "left_anti").select(*prev.columns).unionByName(delta)
    return merged if recent is None else prev.where(~recent).unionByName(merged)


def since_millisecond(col: str, mark: dt.datetime) -> Column:
    """Whether ``col`` lies at or after the millisecond of ``mark``; a key that names ``col`` is no more exact."""
    start = mark.replace(microsecond=mark.microsecond // 1000 * 1000)
    return F.coalesce(F.col(col) >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"), F.lit(False))


def update_where(df: DataFrame, cond, assignments: dict, touched_col: str | None = None, touched_value=None) -> DataFrame:
    """Rows matching ``cond`` get ``assignments`` (column -> Column or value);
    with ``touched_col`` those rows also get ``touched_value`` (a new update
    time). One projection: no join, no second pass."""
    changes = {c: F.when(cond, v if hasattr(v, "alias") else F.lit(v)).otherwise(F.col(c)) for c, v in assignments.items()}
    if touched_col:
        changes[touched_col] = F.when(cond, touched_value if hasattr(touched_value, "alias") else F.lit(touched_value)
                                      ).otherwise(F.col(touched_col))
    return df.withColumns(changes)
