"""Reports over the published star: the sales summary, the order detail and
finance views, and analyses built on them.

Dimension joins are inner equi-joins left to adaptive execution, which
broadcasts a dimension when it is small and splits skewed fact partitions
otherwise. Only the calendar is broadcast explicitly: its row count is known
from its date range before it is built.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge import session
from starforge.functions.parse import integer_or_null
from starforge.operators import scd2
from starforge.operators.star import rollup_partial_sales, rollup_sales, rounded_mean, running_mean, running_sum
from starforge.plans import models, staging
from starforge.plans.models import DIM_DATE_SQL
from starforge.plans.sql_text import (
    EMPLOYEE_SNAPSHOT_SQL, FACT_SELECT, INCREMENTAL_FACT_SQL, LOADED_FULL_REFRESH_SQL, incremental_fact_sql, sql_integer_or_null, sql_rounded_mean,
)
from starforge.plans.warehouse import RAW_LOCATION_KEY, warehouse

SUMMARY_KEYS = ["order_year", "order_month", "category", "sub_category"]

# Reference SQL (DuckDB) over the raw tables registered under their names.
_FACT = f"({INCREMENTAL_FACT_SQL})"
_CAL = f"({DIM_DATE_SQL})"


def _summary_sql(per_level: bool) -> str:
    lvl = ", lvl" if per_level else ""
    windows = {
        "w_year": f"PARTITION BY order_year{lvl}",
        "w_cat": f"PARTITION BY order_year, category{lvl}",
        "w_sub": f"PARTITION BY order_year, sub_category{lvl}",
    }
    order = "ORDER BY order_year ASC NULLS LAST, order_month ASC NULLS LAST"
    win = ", ".join(f"{n} AS ({p} {order})" for n, p in windows.items())
    return f"""
WITH j AS (
  SELECT d.yr AS order_year, d.mth AS order_month, p.category, p.sub_category, f.order_id, f.quantity, f.sales
  FROM {_FACT} f JOIN ({models.DIM_PRODUCTS_CURRENT_SQL}) p ON p.prod_surr_id = f.prod_surr_id
  JOIN {_CAL} d ON f.order_date_id = d.date_id),
s AS (
  SELECT order_year, order_month, category, sub_category, count(order_id) AS total_orders,
         sum(quantity) AS q_sum, count(quantity) AS q_n, sum(sales) AS s_sum, count(sales) AS s_n,
         grouping(order_year, order_month, category, sub_category) AS lvl
  FROM j GROUP BY ROLLUP (order_year, order_month, category, sub_category))
SELECT CAST(order_year AS INTEGER) AS order_year, CAST(order_month AS INTEGER) AS order_month, category, sub_category,
       CAST(total_orders AS BIGINT) AS total_orders, CAST(q_sum AS BIGINT) AS total_quantity,
       {sql_rounded_mean('q_sum', 'q_n', 1, as_double=True)} AS avg_quantity_per_order,
       CAST(s_sum AS DECIMAL(38,2)) AS total_sales,
       CAST({sql_rounded_mean('s_sum', 's_n', 2)} AS DECIMAL(38,2)) AS average_sales_per_order,
       CAST(sum(s_sum) OVER w_year AS DECIMAL(38,2)) AS running_total_by_category_by_month_year,
       CAST({sql_rounded_mean('sum(s_sum) OVER w_cat', 'count(s_sum) OVER w_cat', 2)} AS DECIMAL(38,2))
         AS avg_sales_by_category,
       CAST(sum(s_sum) OVER w_sub AS DECIMAL(38,2)) AS total_sales_by_sub_category_by_year,
       CAST({sql_rounded_mean('sum(s_sum) OVER w_sub', 'count(s_sum) OVER w_sub', 2)} AS DECIMAL(38,2))
         AS avg_sales_by_sub_category{", CAST(lvl AS INTEGER) AS rollup_level" if per_level else ""}
FROM s WINDOW {win}
"""


SALES_SUMMARY_SQL = _summary_sql(per_level=False)
SALES_SUMMARY_PER_LEVEL_SQL = _summary_sql(per_level=True)

_EMP_JOIN = f"JOIN ({models.DIM_EMPLOYEES_CURRENT_SQL}) e ON e.emp_id = {sql_integer_or_null('f.emp_id')}"

def _order_detail_sql(postal_as_string: bool) -> str:
    fact = f"({incremental_fact_sql(False, raw_location=True)})" if postal_as_string else _FACT
    loc_key = "raw_location_surr_id" if postal_as_string else "location_surr_id"
    return f"""
SELECT f.order_id, f.customer_id, c.customer_name, l.country_region, l.region, l.state, l.city, l.postal_code,
       od.yr, od.mth, od.date_day AS order_date, od.date_day AS ship_date, od.day_name, od.quarter_of_yr,
       od.weekend_flag AS order_placed_on_weekend, od.holiday_flag AS order_placed_on_holiday, f.ship_mode,
       e.emp_id, e.first_name, e.last_name, e.job_title, p.product_name, p.category, p.sub_category,
       f.sales, f.quantity, f.cost_percent, f.updated_at
FROM {fact} f {_EMP_JOIN}
JOIN ({models.DIM_PRODUCTS_CURRENT_SQL}) p ON p.prod_surr_id = f.prod_surr_id
JOIN {_CAL} od ON od.date_id = f.order_date_id
JOIN {_CAL} sd ON sd.date_id = f.ship_date_id
JOIN ({models.DIM_CUSTOMERS_CURRENT_SQL}) c ON c.cust_surr_id = f.cust_surr_id
JOIN ({models.DIM_LOCATION_SQL}) l ON l.location_surr_id = f.{loc_key}
"""


ORDER_DETAIL_SQL = _order_detail_sql(postal_as_string=False)
ORDER_DETAIL_POSTAL_AS_STRING_SQL = _order_detail_sql(postal_as_string=True)


def _finance_sql(true_ship_date: bool) -> str:
    ship = "sd.date_day" if true_ship_date else "od.date_day"
    return f"""
SELECT f.order_id, od.date_day AS order_date, {ship} AS ship_date, f.ship_mode, e.emp_id, e.first_name, e.last_name,
       e.job_title, p.product_name, p.category, p.sub_category, f.sales, f.quantity, f.cost_percent, f.updated_at
FROM {_FACT} f {_EMP_JOIN}
JOIN ({models.DIM_PRODUCTS_CURRENT_SQL}) p ON p.prod_surr_id = f.prod_surr_id
JOIN {_CAL} od ON od.date_id = f.order_date_id
JOIN {_CAL} sd ON sd.date_id = f.ship_date_id
"""


FINANCE_ORDERS_SQL = _finance_sql(true_ship_date=False)
FINANCE_ORDERS_TRUE_SHIP_DATE_SQL = _finance_sql(true_ship_date=True)

SALES_BY_REGION_MONTH_SQL = f"""
SELECT yr, mth, region, count(order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(sales) AS DECIMAL(38,2)) AS sales
FROM ({ORDER_DETAIL_SQL}) GROUP BY yr, mth, region
"""

HOLIDAY_WEEKEND_SALES_SQL = f"""
SELECT yr, order_placed_on_weekend, order_placed_on_holiday, count(order_id) AS orders,
       CAST(sum(sales) AS DECIMAL(38,2)) AS sales,
       CAST({sql_rounded_mean('sum(sales)', 'count(sales)', 2)} AS DECIMAL(38,2)) AS avg_sales
FROM ({ORDER_DETAIL_SQL}) GROUP BY yr, order_placed_on_weekend, order_placed_on_holiday
"""

CATEGORY_SALES_YOY_SQL = f"""
WITH g AS (SELECT yr, category, CAST(sum(sales) AS DECIMAL(38,2)) AS sales FROM ({ORDER_DETAIL_SQL}) GROUP BY yr, category)
SELECT g.yr, g.category, g.sales, p.sales AS prev_sales,
       CASE WHEN p.sales IS NULL OR p.sales = 0 THEN NULL ELSE CAST(g.sales AS DOUBLE) / CAST(p.sales AS DOUBLE) - 1 END
         AS growth
FROM g LEFT JOIN g p ON p.yr = g.yr - 1 AND p.category IS NOT DISTINCT FROM g.category
"""

SHIP_MODE_MIX_BY_YEAR_SQL = f"""
WITH g AS (SELECT CAST(year(order_date) AS INTEGER) AS year, ship_mode, count(*) AS lines,
                  CAST(sum(sales) AS DECIMAL(38,2)) AS sales
           FROM ({FINANCE_ORDERS_SQL}) GROUP BY ALL)
SELECT year, ship_mode, lines, sales,
       lines / sum(lines) OVER (PARTITION BY year) AS line_share,
       CASE WHEN sum(sales) OVER (PARTITION BY year) IS NULL OR sum(sales) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE CAST(sales AS DOUBLE) / CAST(sum(sales) OVER (PARTITION BY year) AS DOUBLE) END AS sales_share
FROM g
"""

EMPLOYEE_AS_OF_ORDER_SQL = f"""
WITH f AS (SELECT *, CAST(try_strptime(CAST(order_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS od,
                  {sql_integer_or_null('emp_id')} AS ek
           FROM {_FACT})
SELECT f.fct_primary_key, f.order_id, f.emp_id, f.od AS order_date, v.job_title, v.level, v.status, v.valid_from
FROM f LEFT JOIN ({EMPLOYEE_SNAPSHOT_SQL}) v
  ON v.emp_id = f.ek AND v.valid_from <= CAST(f.od AS TIMESTAMP)
 AND (v.valid_to IS NULL OR CAST(f.od AS TIMESTAMP) < v.valid_to)
"""

REPORT_ROW_LOSS_SQL = f"""
WITH f AS (SELECT *, {sql_integer_or_null('emp_id')} AS ek FROM {_FACT}),
emp AS MATERIALIZED ({models.DIM_EMPLOYEES_CURRENT_SQL}),
prod AS MATERIALIZED ({models.DIM_PRODUCTS_CURRENT_SQL}),
cal AS MATERIALIZED ({DIM_DATE_SQL}),
cust AS MATERIALIZED ({models.DIM_CUSTOMERS_CURRENT_SQL}),
loc AS MATERIALIZED ({models.DIM_LOCATION_SQL}),
charged AS (
  SELECT sales, CASE
    WHEN NOT EXISTS (SELECT 1 FROM emp WHERE emp.emp_id = f.ek) THEN 'employee'
    WHEN NOT EXISTS (SELECT 1 FROM prod WHERE prod.prod_surr_id = f.prod_surr_id) THEN 'product'
    WHEN NOT EXISTS (SELECT 1 FROM cal WHERE cal.date_id = f.order_date_id) THEN 'order_date'
    WHEN NOT EXISTS (SELECT 1 FROM cal WHERE cal.date_id = f.ship_date_id) THEN 'ship_date'
    WHEN NOT EXISTS (SELECT 1 FROM cust WHERE cust.cust_surr_id = f.cust_surr_id) THEN 'customer'
    WHEN NOT EXISTS (SELECT 1 FROM loc WHERE loc.location_surr_id = f.location_surr_id) THEN 'location'
    ELSE 'kept' END AS reason
  FROM f),
counted AS (SELECT reason, count(*) AS rows, sum(sales) AS sales FROM charged GROUP BY reason)
SELECT r.reason, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, CAST(coalesce(c.sales, 0) AS DECIMAL(38,2)) AS sales
FROM (VALUES ('employee'), ('product'), ('order_date'), ('ship_date'), ('customer'), ('location'), ('kept')) r(reason)
LEFT JOIN counted c USING (reason)
"""

_KEPT_LINES = LOADED_FULL_REFRESH_SQL.replace(f"SELECT {FACT_SELECT} FROM kept", f"SELECT {FACT_SELECT}, source_file FROM kept")
ORDER_DROP_ACCOUNTING_SQL = f"""
WITH f AS MATERIALIZED (SELECT *, {sql_integer_or_null('emp_id')} AS ek FROM ({_KEPT_LINES})),
emp AS MATERIALIZED (SELECT DISTINCT emp_id FROM ({models.DIM_EMPLOYEES_CURRENT_SQL})),
prod AS MATERIALIZED ({models.DIM_PRODUCTS_CURRENT_SQL}),
cal AS MATERIALIZED ({DIM_DATE_SQL}),
cust AS MATERIALIZED ({models.DIM_CUSTOMERS_CURRENT_SQL}),
loc AS MATERIALIZED ({models.DIM_LOCATION_SQL}),
held AS MATERIALIZED (SELECT DISTINCT fct_primary_key FROM {_FACT}),
sorted AS (SELECT source_file, fct_primary_key IN (SELECT fct_primary_key FROM held) AS held,
  ek IN (SELECT emp_id FROM emp) AND prod_surr_id IN (SELECT prod_surr_id FROM prod) AND order_date_id IN (SELECT date_id FROM cal)
  AND ship_date_id IN (SELECT date_id FROM cal) AND cust_surr_id IN (SELECT cust_surr_id FROM cust)
  AND location_surr_id IN (SELECT location_surr_id FROM loc) AS found FROM f),
k AS (SELECT source_file, count(*) AS kept, count(*) FILTER (WHERE NOT held) AS missed,
             count(*) FILTER (WHERE held AND found) AS reported FROM sorted GROUP BY 1),
d AS (SELECT source_file, count(*) AS rows, source_file IN (
        SELECT path FROM staged_files WHERE modification_time <= (SELECT max(run_ts) FROM build_runs)) AS loaded FROM order_rows GROUP BY 1)
SELECT source_file, rows, CASE WHEN loaded THEN 0 ELSE rows END AS not_loaded,
       CASE WHEN loaded THEN rows - coalesce(kept, 0) ELSE 0 END AS repeated, coalesce(missed, 0) AS missed,
       coalesce(kept - missed - reported, 0) AS unreported, coalesce(reported, 0) AS reported
FROM d LEFT JOIN k USING (source_file)
"""

TOP_AGENTS_BY_YEAR_SQL = f"""
SELECT CAST(year AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, emp_id, first_name, last_name, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY sales DESC, emp_id ASC, first_name ASC NULLS FIRST,
                                                        last_name ASC NULLS FIRST) AS rank
  FROM (SELECT year(order_date) AS year, emp_id, first_name, last_name, CAST(sum(sales) AS DECIMAL(38,2)) AS sales
        FROM ({FINANCE_ORDERS_SQL}) WHERE sales IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""



def _calendar(spark: SparkSession, folder: str) -> DataFrame:
    dd = warehouse(spark, folder).dim_date()
    return F.broadcast(dd)  # one row per day of the default date range


def sales_summary(spark: SparkSession, folder: str, per_level: bool = False) -> DataFrame:
    """Sales by year, month, category and sub-category with rollup subtotals and
    running window measures.

    The windows run over every rollup row, subtotals included, ordered by year
    and month with NULLs last; with ``per_level`` each window also partitions
    by ``rollup_level`` so subtotals do not inflate running totals.
    """
    wh = warehouse(spark, folder)
    fact = wh.fact_incremental().select("prod_surr_id", "order_date_id", "order_id", "quantity", "sales")
    prod = wh.dim_products_current().select("prod_surr_id", "category", "sub_category")
    cal = _calendar(spark, folder).select("date_id", F.col("yr").alias("order_year"), F.col("mth").alias("order_month"))
    joined = fact.join(prod, "prod_surr_id").join(cal, F.col("order_date_id") == F.col("date_id"))
    return _with_running_measures(rollup_sales(joined, SUMMARY_KEYS), per_level)


def sales_summary_from_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The sales summary from stored monthly sums per product instead of the fact's rows.

    The calendar of the reports consists of whole months, so a month's sums count wholly or not at all.
    """
    wh = warehouse(spark, folder)
    prod = wh.dim_products_current().select("prod_surr_id", "category", "sub_category")
    months = _calendar(spark, folder).select(
        F.col("yr").alias("order_year"), F.col("mth").alias("order_month"), (F.col("yr") * 100 + F.col("mth")).alias("month")).distinct()
    joined = wh.figures("product_sales").join(prod, "prod_surr_id").join(F.broadcast(months), "month")
    return _with_running_measures(rollup_partial_sales(joined, SUMMARY_KEYS), False)


def _with_running_measures(summary: DataFrame, per_level: bool) -> DataFrame:
    order = [F.col("order_year").asc_nulls_last(), F.col("order_month").asc_nulls_last()]
    level = ["rollup_level"] if per_level else []
    w_year = Window.partitionBy("order_year", *level).orderBy(*order)
    w_cat = Window.partitionBy("order_year", "category", *level).orderBy(*order)
    w_sub = Window.partitionBy("order_year", "sub_category", *level).orderBy(*order)
    out = summary.select(
        *[F.col(k).cast("int" if k in ("order_year", "order_month") else "string").alias(k) for k in SUMMARY_KEYS],
        "total_orders",
        "total_quantity",
        "avg_quantity_per_order",
        "total_sales",
        "average_sales_per_order",
        running_sum("total_sales", w_year).alias("running_total_by_category_by_month_year"),
        running_mean("total_sales", w_cat).alias("avg_sales_by_category"),
        running_sum("total_sales", w_sub).alias("total_sales_by_sub_category_by_year"),
        running_mean("total_sales", w_sub).alias("avg_sales_by_sub_category"),
        "rollup_level",
    )
    return out if per_level else out.drop("rollup_level")


def sales_summary_per_level(spark: SparkSession, folder: str) -> DataFrame:
    return sales_summary(spark, folder, per_level=True)


def _with_employee_key(fact: DataFrame) -> DataFrame:
    return fact.withColumn("__emp_key", integer_or_null(F.col("emp_id")))


def _short_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash keys as bytes, half as long as their text: joins of large tables shuffle them with every row."""
    return rows.withColumns({key: F.unhex(key) for key in keys})


def order_detail(spark: SparkSession, folder: str, postal_as_string: bool = False) -> DataFrame:
    """Order-level report joining the fact to the five current dimensions and
    the calendar twice (order date and ship date).

    ``ship_date`` repeats the order-date calendar day, as published; the
    ship-date join only filters. With ``postal_as_string`` the fact's location
    key is the hash of the postal code as delivered, so zero-led codes match the
    location dimension.
    """
    wh = warehouse(spark, folder)
    fact = wh.fact_state()
    if postal_as_string:
        fact = fact.withColumn("location_surr_id", F.col(RAW_LOCATION_KEY))
    fact = _with_employee_key(fact.drop(RAW_LOCATION_KEY)).drop("emp_id")
    fact = _short_keys(fact, "prod_surr_id", "cust_surr_id", "location_surr_id")
    emp = wh.dim_employees_current().select(
        F.col("emp_id").alias("__emp_key"), "emp_id", "first_name", "last_name", "job_title"
    )
    prod = _short_keys(wh.dim_products_current().select("prod_surr_id", "product_name", "category", "sub_category"), "prod_surr_id")
    cal = _calendar(spark, folder)
    od = cal.select(
        F.col("date_id").alias("order_date_id"), "yr", "mth", F.col("date_day").alias("order_day"),
        "day_name", "quarter_of_yr",
        F.col("weekend_flag").alias("order_placed_on_weekend"),
        F.col("holiday_flag").alias("order_placed_on_holiday"),
    )
    sd = cal.select(F.col("date_id").alias("ship_date_id"))
    cust = _short_keys(wh.dim_customers_current().select("cust_surr_id", "customer_name"), "cust_surr_id")
    loc = _short_keys(wh.dim_location().select(
        "location_surr_id", "country_region", "region", "state", "city", "postal_code"), "location_surr_id")
    j = (
        fact.join(emp, "__emp_key")
        .join(prod, "prod_surr_id")
        .join(od, "order_date_id")
        .join(sd, "ship_date_id")
        .join(cust, "cust_surr_id")
        .join(loc, "location_surr_id")
    )
    return j.select(
        "order_id", "customer_id", "customer_name", "country_region", "region", "state", "city", "postal_code",
        "yr", "mth", F.col("order_day").alias("order_date"), F.col("order_day").alias("ship_date"),
        "day_name", "quarter_of_yr", "order_placed_on_weekend", "order_placed_on_holiday", "ship_mode",
        "emp_id", "first_name", "last_name", "job_title", "product_name", "category", "sub_category",
        "sales", "quantity", "cost_percent", "updated_at",
    )


def order_detail_postal_as_string(spark: SparkSession, folder: str) -> DataFrame:
    return order_detail(spark, folder, postal_as_string=True)


def finance_orders(spark: SparkSession, folder: str, true_ship_date: bool = False) -> DataFrame:
    """Finance view of orders with sales agent, product and dates.

    As published, ``ship_date`` is the order-date calendar day; with
    ``true_ship_date`` it comes from the ship-date calendar row.
    """
    wh = warehouse(spark, folder)
    fact = _short_keys(_with_employee_key(wh.fact_incremental()).drop("emp_id"), "prod_surr_id")
    emp = wh.dim_employees_current().select(
        F.col("emp_id").alias("__emp_key"), "emp_id", "first_name", "last_name", "job_title"
    )
    prod = _short_keys(wh.dim_products_current().select("prod_surr_id", "product_name", "category", "sub_category"), "prod_surr_id")
    cal = _calendar(spark, folder)
    od = cal.select(F.col("date_id").alias("order_date_id"), F.col("date_day").alias("order_day"))
    sd = cal.select(F.col("date_id").alias("ship_date_id"), F.col("date_day").alias("ship_day"))
    j = fact.join(emp, "__emp_key").join(prod, "prod_surr_id").join(od, "order_date_id").join(sd, "ship_date_id")
    return j.select(
        "order_id", F.col("order_day").alias("order_date"),
        F.col("ship_day" if true_ship_date else "order_day").alias("ship_date"),
        "ship_mode", "emp_id", "first_name", "last_name", "job_title", "product_name", "category",
        "sub_category", "sales", "quantity", "cost_percent", "updated_at",
    )


def finance_orders_true_ship_date(spark: SparkSession, folder: str) -> DataFrame:
    return finance_orders(spark, folder, true_ship_date=True)


def sales_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders, quantity and sales per sales region, from the order detail."""
    return order_detail(spark, folder).groupBy("yr", "mth", "region").agg(
        F.count("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales").cast("decimal(38,2)").alias("sales"),
    )


def holiday_weekend_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales on weekends and holidays against other days, per year."""
    g = order_detail(spark, folder).groupBy("yr", "order_placed_on_weekend", "order_placed_on_holiday").agg(
        F.count("order_id").alias("orders"),
        F.sum("sales").alias("__sum"),
        F.count("sales").alias("__n"),
    )
    return g.select(
        "yr", "order_placed_on_weekend", "order_placed_on_holiday", "orders",
        F.col("__sum").cast("decimal(38,2)").alias("sales"),
        rounded_mean(F.col("__sum"), F.col("__n"), 2, 2, "decimal(38,2)").alias("avg_sales"),
    )


def ship_mode_mix_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of lines and sales by ship mode per order year, from the finance view."""
    g = finance_orders(spark, folder).groupBy(F.year("order_date").alias("year"), "ship_mode").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("decimal(38,2)").alias("sales")
    )
    per_year = Window.partitionBy("year")
    year_sales = F.sum("sales").over(per_year)
    return g.select(
        F.col("year").cast("int").alias("year"), "ship_mode", "lines", "sales",
        (F.col("lines") / F.sum("lines").over(per_year)).cast("double").alias("line_share"),
        F.when(year_sales.isNull() | (year_sales == 0), F.lit(None)).otherwise(
            F.col("sales").cast("double") / year_sales.cast("double")
        ).alias("sales_share"),
    )


def top_agents_by_year(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` sales agents by sales in each order year (a top-k report)."""
    g = (
        finance_orders(spark, folder)
        .where(F.col("sales").isNotNull())
        .groupBy(F.year("order_date").alias("year"), "emp_id", "first_name", "last_name")
        .agg(F.sum("sales").cast("decimal(38,2)").alias("sales"))
    )
    w = Window.partitionBy("year").orderBy(
        F.col("sales").desc(), F.col("emp_id").asc(), F.col("first_name").asc_nulls_first(),
        F.col("last_name").asc_nulls_first(),
    )
    return g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        F.col("year").cast("int").alias("year"), F.col("rank").cast("int").alias("rank"),
        "emp_id", "first_name", "last_name", "sales",
    )


def category_sales_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per category with the change against the prior year."""
    g = order_detail(spark, folder).groupBy("yr", "category").agg(F.sum("sales").cast("decimal(38,2)").alias("sales"))
    prev = g.select((F.col("yr") + 1).alias("__yr"), F.col("category").alias("__cat"), F.col("sales").alias("prev_sales"))
    j = g.join(prev, (F.col("yr") == F.col("__yr")) & F.col("category").eqNullSafe(F.col("__cat")), "left")
    growth = F.when(
        F.col("prev_sales").isNull() | (F.col("prev_sales") == 0), F.lit(None)
    ).otherwise(F.col("sales").cast("double") / F.col("prev_sales").cast("double") - 1)
    return j.select("yr", "category", "sales", "prev_sales", growth.alias("growth"))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++, 1% rsd)."""
    staged = warehouse(spark, folder).staged_orders().where(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    )
    return staged.groupBy(F.year("order_date").alias("yr"), F.month("order_date").alias("mth")).agg(
        F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("customers"),
        F.count(F.lit(1)).alias("rows"),
    )


# Relative value error of the quantile buckets (the bound each quantile keeps).
QUANTILE_RELATIVE_ERROR = 0.01


def approx_sales_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per category.

    Values fall into logarithmic buckets whose bounds grow by a factor
    (1 + a) / (1 - a), so any value is within relative error a of its bucket's
    representative. Bucket counts are a partial hash aggregate (state is a few
    thousand buckets per category, whatever the row count); a running count
    over each category's ordered buckets finds the bucket that holds the exact
    quantile (the smallest value with at least q * n values at or below it).
    Negative values use mirrored buckets and zero a bucket of its own.
    """
    a = QUANTILE_RELATIVE_ERROR
    gamma = (1 + a) / (1 - a)
    staged = warehouse(spark, folder).staged_orders().where(F.col("sales").isNotNull())
    v = F.col("sales").cast("double")
    sign = F.signum(v).cast("int")
    index = F.when(v != 0, F.ceil(F.log(F.abs(v)) / F.lit(math.log(gamma)))).otherwise(F.lit(0)).cast("long")
    buckets = staged.groupBy("category", sign.alias("sign"), index.alias("idx")).agg(F.count(F.lit(1)).alias("n"))
    rep = F.col("sign") * F.lit(2.0) * F.pow(F.lit(gamma), F.col("idx")) / F.lit(gamma + 1)
    order = [F.col("sign"), (F.col("sign") * F.col("idx"))]
    by_cat = Window.partitionBy("category")
    ranked = buckets.select(
        "category", rep.alias("value"),
        F.sum("n").over(by_cat.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("n").over(by_cat).alias("lines"),
    )
    quantiles = [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]
    found = ranked.groupBy("category").agg(
        F.first("lines").cast("bigint").alias("lines"),
        *[F.min_by("value", F.when(F.col("cum") >= F.lit(q) * F.col("lines"), F.col("cum"))).alias(name)
          for q, name in quantiles],
    )
    return found.select("category", "lines", *[F.col(name).cast("double").alias(name) for _, name in quantiles])


def employee_as_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact row with the employee version valid at its order date (00:00).

    An equi-join on the employee id plus the half-open validity interval; a
    fact row with no valid version keeps NULL version columns.
    """
    wh = warehouse(spark, folder)
    fact = wh.fact_incremental().select(
        "fct_primary_key", "order_id", "emp_id",
        F.expr("make_date(order_date_id div 10000, order_date_id div 100 % 100, order_date_id % 100)").alias("order_date"),
    )
    fact = fact.withColumn("__emp_key", integer_or_null(F.col("emp_id"))).withColumn(
        "__instant", F.col("order_date").cast("timestamp_ntz")
    )
    hist = wh.employee_versions().select(
        F.col("emp_id").alias("__v_emp"), "job_title", "level", "status", "valid_from", "valid_to"
    )
    j = scd2.as_of_join(fact, hist, F.col("__emp_key"), "__v_emp", F.col("__instant"), how="left")
    return j.select("fct_primary_key", "order_id", "emp_id", "order_date", "job_title", "level", "status", "valid_from")


# Joins of the order detail report in order, then the rows that pass them all.
ROW_LOSS_REASONS = ["employee", "product", "order_date", "ship_date", "customer", "location", "kept"]


def _charged(spark: SparkSession, folder: str, fact: DataFrame, *keep: str) -> DataFrame:
    """Fact rows with the first join of the order detail that loses them as ``reason``; only the columns ``keep`` stay."""
    wh = warehouse(spark, folder)
    fact = _with_employee_key(fact)
    cal_ids = _calendar(spark, folder).select("date_id")
    parents = [
        ("employee", "__emp_key", wh.dim_employees_current().select(F.col("emp_id").alias("__k"))),
        ("product", "prod_surr_id", wh.dim_products_current().select(F.col("prod_surr_id").alias("__k"))),
        ("order_date", "order_date_id", cal_ids.select(F.col("date_id").alias("__k"))),
        ("ship_date", "ship_date_id", cal_ids.select(F.col("date_id").alias("__k"))),
        ("customer", "cust_surr_id", wh.dim_customers_current().select(F.col("cust_surr_id").alias("__k"))),
        ("location", "location_surr_id", wh.dim_location().select(F.col("location_surr_id").alias("__k"))),
    ]
    flagged = fact.select(*keep, *{p[1] for p in parents})
    for reason, key, parent in parents:
        # Few key values have no parent: fact rows meet only those, not whole dimensions. They are
        # stored first, so that their size is known and fact rows are not shuffled to meet a few keys.
        keys = fact.select(key).where(F.col(key).isNotNull()).distinct()
        orphans = session.materialize(keys.join(parent.withColumnRenamed("__k", key), key, "left_anti"), f"orphans_{reason}")
        flagged = flagged.join(orphans.withColumn(f"__lost_{reason}", F.lit(True)), key, "left")
    reason_col = F.lit("kept")
    for reason, key, _ in reversed(parents):
        reason_col = F.when(F.col(key).isNull() | F.col(f"__lost_{reason}"), F.lit(reason)).otherwise(reason_col)
    return flagged.select(*keep, reason_col.alias("reason"))


def report_row_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows the order detail report drops, charged to the first join that loses them."""
    fact = warehouse(spark, folder).fact_incremental()
    counted = _charged(spark, folder, fact, "sales").groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales").alias("sales")
    )
    all_reasons = spark.createDataFrame([(r,) for r in ROW_LOSS_REASONS], "reason string")
    return all_reasons.join(counted, "reason", "left").select(
        "reason",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("sales"), F.lit(0)).cast("decimal(38,2)").alias("sales"),
    )



def orders_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose order or ship date is no day of the calendar, which the reports therefore drop."""
    wh = warehouse(spark, folder)
    roles = F.explode(F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(f"{role}_date_id").alias("date_id")) for role in ("order", "ship")
    ])).alias("r")
    dated = wh.fact_incremental().select(roles, "fct_primary_key", "order_id", "sales").where("r.date_id is not null")
    day = F.expr("make_date(date_id div 10000, date_id div 100 % 100, date_id % 100)").alias("date_day")
    outside = dated.select("r.*", "fct_primary_key", "order_id", "sales").join(
        F.broadcast(wh.dim_date().select("date_id")), "date_id", "left_anti"
    )
    return outside.select("role", day, "fct_primary_key", "order_id", "sales")


def order_drop_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every raw order row, per drop: the counts add up to the rows of the drop.

    Rows count as not loaded, repeated, missed by the incremental load, lost by the
    order detail report, or reported. Copies are cut down to one line per
    de-duplication key as in the fact; only those lines meet the fact and the dimensions.
    """
    wh = warehouse(spark, folder)
    seq = len(wh.runs)
    loads = wh.file_loads().select(F.col("path").alias("source_file"), F.lit(True).alias("loaded"))
    drops = wh.raw("order_rows").groupBy("source_file").agg(F.count("*").alias("rows")).join(loads, "source_file", "left")
    alive = (F.col("from_seq") <= seq) & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))
    lines = staging.fact_rows(wh.survivors().where(alive), extra=("source_file",))
    key = F.unhex("fct_primary_key").alias("key")  # half as long
    missed = session.materialize(
        lines.select(key).join(wh.fact_incremental().select(key), "key", "left_anti").distinct(), "missed_lines")
    charged = _charged(spark, folder, lines.withColumn("key", key), "source_file", "key").join(
        missed.withColumn("missed", F.lit(True)), "key", "left")
    in_fact, whole = F.col("missed").isNull(), F.col("reason") == "kept"
    kept = charged.groupBy("source_file").agg(
        F.count("*").alias("kept"), F.count_if(~in_fact).alias("missed"),
        F.count_if(in_fact & ~whole).alias("unreported"), F.count_if(in_fact & whole).alias("reported"))
    n = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return drops.join(kept, "source_file", "left").select(
        "source_file", "rows", F.when(F.col("loaded"), 0).otherwise(F.col("rows")).cast("long").alias("not_loaded"),
        F.when(F.col("loaded"), F.col("rows") - n("kept")).otherwise(0).cast("long").alias("repeated"),
        *[n(c).alias(c) for c in ("missed", "unreported", "reported")])
