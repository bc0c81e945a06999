"""Manual corrections to the raw orders table, and cosmetic name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import normal_name
from starforge.operators.dedupe import keep_first
from starforge.plans import marts, staging
from starforge.plans.models import FACT_ORDERS_FULL_REFRESH_SQL
from starforge.plans.monthly import month_of_fact
from starforge.plans.warehouse import warehouse
from starforge.sources import tables

# Raw order columns that analysts may correct.
CORRECTABLE = ["ship_mode", "quantity", "sales", "ship_date", "customer_name", "region"]


# Reference SQL (DuckDB) over the raw tables registered under their names.
APPLY_CORRECTIONS_SQL = f"""
WITH c AS (SELECT *, lower(trim(column_name)) AS col FROM order_corrections),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, col
                                                  ORDER BY corrected_at DESC, correction_id DESC) AS rn
                     FROM c WHERE col IN ({", ".join(f"'{x}'" for x in CORRECTABLE)})) WHERE rn = 1),
p AS (SELECT order_id, max(corrected_at) AS bumped,
             {", ".join(f"bool_or(col = '{x}') AS set_{x}, max(new_value) FILTER (WHERE col = '{x}') AS v_{x}"
                        for x in CORRECTABLE)}
      FROM w GROUP BY order_id)
SELECT {", ".join(
    f"CASE WHEN p.set_{x} THEN p.v_{x} ELSE o.{x} END AS {x}" if x in CORRECTABLE
    else ("coalesce(p.bumped, o.updated_at) AS updated_at" if x == "updated_at" else f"o.{x}")
    for x in tables.RAW_ORDER_COLUMNS + ["source_file"])}
FROM order_rows o LEFT JOIN p ON p.order_id = o.order_id
"""


# White space as Python's str.split() sees it, for the normalised name.
_WHITE_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
CUSTOMER_NAME_VARIANTS_SQL = f"""
WITH n AS (SELECT DISTINCT customer_id, customer_name FROM order_rows
           WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL)
SELECT customer_id, count(*) AS raw_names,
       count(DISTINCT lower(trim(regexp_replace(nfc_normalize(customer_name), '{_WHITE_SPACE}', ' ', 'g'))))
         AS normal_names
FROM n GROUP BY customer_id HAVING count(*) > normal_names
"""

_CORRECTED_FACT = FACT_ORDERS_FULL_REFRESH_SQL.replace("FROM order_rows", f"FROM ({APPLY_CORRECTIONS_SQL})")
_MONTHS = "SELECT order_date_id // 100 AS month, count(*) AS n, sum(quantity) AS quantity, sum(sales) AS sales FROM ({0}) GROUP BY 1"
CORRECTIONS_IMPACT_SQL = f"""
SELECT CAST(coalesce(b.month, a.month) // 100 AS INTEGER) AS yr, CAST(coalesce(b.month, a.month) % 100 AS INTEGER) AS mth,
       coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       CAST(b.quantity AS BIGINT) AS quantity_before, CAST(a.quantity AS BIGINT) AS quantity_after,
       CAST(b.sales AS DECIMAL(38,2)) AS sales_before, CAST(a.sales AS DECIMAL(38,2)) AS sales_after
FROM ({_MONTHS.format(FACT_ORDERS_FULL_REFRESH_SQL)}) b FULL JOIN ({_MONTHS.format(_CORRECTED_FACT)}) a ON a.month IS NOT DISTINCT FROM b.month
"""


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """Per order and column, the latest correction (ties to the larger id)."""
    norm = corrections.withColumn("column_name", F.lower(F.trim(F.col("column_name")))).where(
        F.col("column_name").isin(*CORRECTABLE)
    )
    return keep_first(norm, ["order_id", "column_name"], [F.col("corrected_at").desc(), F.col("correction_id").desc()])


def apply_corrections_to(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Raw rows with their order's winning corrections applied and ``updated_at``
    bumped to the latest applied correction.

    The winners are pivoted to one row per order before the join, so each raw
    row meets at most one correction row and no raw row is repeated.
    """
    wins = winning_corrections(corrections)
    per_order = wins.groupBy("order_id").agg(
        F.max("corrected_at").alias("__bumped"),
        *[
            F.max(F.when(F.col("column_name") == c, F.struct(F.col("new_value").alias("v")))).alias(f"__set_{c}")
            for c in CORRECTABLE
        ],
    )
    j = raw.join(per_order, "order_id", "left")
    out = []
    for c in raw.columns:
        if c in CORRECTABLE:
            out.append(F.when(F.col(f"__set_{c}").isNotNull(), F.col(f"__set_{c}.v")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("__bumped"), F.col("updated_at")).alias("updated_at"))
        else:
            out.append(F.col(c))
    return j.select(*out)


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the raw orders table with analysts' corrections applied.

    It is published as ``order_rows_corrected``; the previous version stays
    readable until the new one is complete.
    """
    raw = tables.order_rows(spark, folder)
    fixed = apply_corrections_to(raw, tables.order_corrections(spark, folder))
    marts.publish(fixed, folder, "order_rows_corrected")
    return marts.read_mart(spark, folder, "order_rows_corrected")


_FIGURES = ("rows", "quantity", "n_quantity", "sales", "n_sales")


def _by_month(fact: DataFrame) -> DataFrame:
    """Fact rows, quantity and sales per order month, with the number of values that each sum has."""
    return fact.groupBy(month_of_fact().alias("month")).agg(
        F.count("*").alias("rows"), F.sum("quantity").alias("quantity"), F.count("quantity").alias("n_quantity"),
        F.sum("sales").alias("sales"), F.count("sales").alias("n_sales"),
    )


def _rebuilt(raw: DataFrame) -> DataFrame:
    return staging.fact_rows(staging.dedupe_orders(staging.stage_orders(raw)))


def corrections_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, quantity and sales per order month before and after the corrections, in a fact rebuilt from all raw rows.

    Corrections keep the order number, which is part of the de-duplication key: a
    corrected row can only leave or join groups of its own order. So the stored
    rebuild gives the figures before, and only corrected orders are rebuilt twice,
    without and with their corrections, to tell what changes.
    """
    wh = warehouse(spark, folder)
    raw, corrections = wh.raw("order_rows"), wh.raw("order_corrections")
    corrected = raw.join(winning_corrections(corrections).select("order_id").distinct(), "order_id", "left_semi").select(*raw.columns)
    signed = lambda figures, sign: figures.select("month", *[(F.col(c) * sign).alias(c) for c in _FIGURES])
    before = _by_month(wh.stored("fact_full_refresh", wh.fact_full_refresh))
    change = signed(_by_month(_rebuilt(corrected)), -1).unionByName(signed(_by_month(_rebuilt(apply_corrections_to(corrected, corrections))), 1))
    times = ("before", "after")
    counts_for = lambda figures, *held: figures.select("month", *[
        (F.col(c) if t in held else F.lit(0)).cast("decimal(38,2)").alias(f"{c}_{t}") for c in _FIGURES for t in times])
    both = counts_for(before, *times).unionByName(counts_for(change, "after")).groupBy("month").agg(
        *[F.coalesce(F.sum(f"{c}_{t}"), F.lit(0)).alias(f"{c}_{t}") for c in _FIGURES for t in times])
    total = lambda name, t, kind: F.when(F.col(f"n_{name}_{t}") > 0, F.col(f"{name}_{t}")).cast(kind).alias(f"{name}_{t}")
    return both.where("rows_before > 0 or rows_after > 0").select(
        F.floor(F.col("month") / 100).cast("int").alias("yr"), (F.col("month") % 100).cast("int").alias("mth"),
        *[F.col(f"rows_{t}").cast("long").alias(f"rows_{t}") for t in times],
        *[total("quantity", t, "long") for t in times], *[total("sales", t, "decimal(38,2)") for t in times])


def customer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose delivered names differ only by case, white space or
    Unicode form. Names are de-duplicated per customer before normalising, so
    the Python step sees each distinct name once."""
    raw = tables.order_rows(spark, folder).where(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
    names = raw.select("customer_id", "customer_name").distinct()
    return (
        names.withColumn("__normal", normal_name(F.col("customer_name")))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("raw_names"), F.count_distinct("__normal").alias("normal_names"))
        .where(F.col("raw_names") > F.col("normal_names"))
    )
