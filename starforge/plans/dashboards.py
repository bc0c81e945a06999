"""Tables behind the management dashboard: monthly figures, customers over time, shipping and sales trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.calendar import DEFAULT_END, DEFAULT_START
from starforge.operators.ranks import rank_scores
from starforge.operators.star import rounded_mean
from starforge.plans import marts, reports
from starforge.plans.monthly import day
from starforge.plans.sql_text import INCREMENTAL_FACT_SQL, sql_rounded_mean
from starforge.plans.warehouse import warehouse

# Reference SQL (DuckDB) over the raw tables registered under their names.
_DAY = "make_date({0} // 10000, {0} // 100 % 100, {0} % 100)"
_DATED = f"""(SELECT *, {_DAY.format('order_date_id')} AS order_day, {_DAY.format('ship_date_id')} AS ship_day,
  order_date_id // 100 AS month FROM ({INCREMENTAL_FACT_SQL}) WHERE order_date_id IS NOT NULL)"""

MONTHLY_KPIS_SQL = f"""
WITH f AS MATERIALIZED {_DATED},
first AS (SELECT customer_id, min(month) AS month FROM f WHERE customer_id IS NOT NULL GROUP BY 1),
new AS (SELECT month, count(*) AS n FROM first GROUP BY 1),
m AS (SELECT month, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers, sum(quantity) AS quantity,
             sum(sales) AS sales, sum(sales * (1 - cost_percent)) AS gross_profit, avg(ship_day - order_day) AS days FROM f GROUP BY 1)
SELECT CAST(month // 100 AS INTEGER) AS yr, CAST(month % 100 AS INTEGER) AS mth, orders, customers, coalesce(n, 0) AS new_customers,
       CAST(quantity AS BIGINT) AS quantity, CAST(sales AS DECIMAL(38,2)) AS sales, CAST(gross_profit AS DECIMAL(38,4)) AS gross_profit,
       CAST({sql_rounded_mean('sales', 'orders', 2)} AS DECIMAL(38,2)) AS avg_order_sales, days AS avg_days_to_ship
FROM m LEFT JOIN new USING (month)
"""

CUSTOMER_RETENTION_SQL = f"""
WITH f AS MATERIALIZED (SELECT * FROM {_DATED} WHERE customer_id IS NOT NULL),
first AS (SELECT customer_id, date_trunc('month', min(order_day)) AS cohort_month FROM f GROUP BY 1),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(datediff('month', cohort_month, order_day) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention, CAST(sum(sales) AS DECIMAL(38,2)) AS sales
FROM f JOIN first USING (customer_id) JOIN size USING (cohort_month) GROUP BY 1, 2
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH c AS MATERIALIZED (SELECT customer_id, max(order_day) AS last_order_date, count(DISTINCT order_id) AS orders,
                               CAST(coalesce(sum(sales), 0) AS DECIMAL(38,2)) AS sales
                        FROM {_DATED} WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT *, {", ".join(
    f"CAST(1 + (5 * (rank() OVER (ORDER BY {c}) - 1)) // count(*) OVER () AS INTEGER) AS {name}_score"
    for name, c in (("recency", "last_order_date"), ("frequency", "orders"), ("sales", "sales")))}
FROM c
"""

_DAYS = f"(SELECT CAST(range AS DATE) AS date_day FROM range(DATE '{DEFAULT_START}', DATE '{DEFAULT_END}', INTERVAL 1 DAY))"
SHIPPING_BACKLOG_SQL = f"""
WITH f AS MATERIALIZED (SELECT order_day, ship_day, count(*) AS n, coalesce(sum(sales), 0) AS sales
                        FROM {_DATED} WHERE ship_date_id IS NOT NULL GROUP BY 1, 2)
SELECT date_day, CAST(coalesce(sum(n) FILTER (WHERE order_day = date_day), 0) AS BIGINT) AS placed,
       CAST(coalesce(sum(n) FILTER (WHERE ship_day = date_day), 0) AS BIGINT) AS shipped,
       CAST(coalesce(sum(n) FILTER (WHERE order_day <= date_day AND ship_day > date_day), 0) AS BIGINT) AS waiting,
       CAST(coalesce(sum(sales) FILTER (WHERE order_day <= date_day AND ship_day > date_day), 0) AS DECIMAL(38,2)) AS waiting_sales,
       CAST(date_day - min(order_day) FILTER (WHERE order_day <= date_day AND ship_day > date_day) AS INTEGER) AS longest_wait
FROM {_DAYS} LEFT JOIN f ON order_day = date_day OR ship_day = date_day OR (order_day <= date_day AND ship_day > date_day)
GROUP BY date_day
"""

DAILY_SALES_TREND_SQL = f"""
WITH d AS MATERIALIZED (SELECT order_date AS date_day, category, sum(sales) AS sales FROM ({reports.ORDER_DETAIL_SQL}) GROUP BY 1, 2),
grid AS (SELECT x.date_day, c.category, coalesce((SELECT sum(sales) FROM d WHERE d.date_day = x.date_day
                AND d.category IS NOT DISTINCT FROM c.category), 0) AS sales
              FROM {_DAYS} x CROSS JOIN (SELECT DISTINCT category FROM d) c),
w AS (SELECT *, sum(sales) OVER (PARTITION BY category ORDER BY date_day ROWS 27 PRECEDING) AS sales_28d,
             sum(sales) OVER (PARTITION BY category, year(date_day) ORDER BY date_day) AS sales_ytd FROM grid)
SELECT date_day, category, CAST(sales AS DECIMAL(38,2)) AS sales, CAST(sales_28d AS DECIMAL(38,2)) AS sales_28d,
       CAST(sales_ytd AS DECIMAL(38,2)) AS sales_ytd,
       CAST(lag(sales_28d, 364) OVER (PARTITION BY category ORDER BY date_day) AS DECIMAL(38,2)) AS sales_28d_last_year
FROM w
"""


def _first_months(sales: DataFrame) -> DataFrame:
    """Customer months with the customer's first one."""
    return sales.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, customers, sales, gross profit and shipping time per order month, published as ``monthly_kpis``.

    All but the new customers are stored per month; those follow from the months
    in which each customer bought, so neither needs the fact again after a run.
    """
    wh = warehouse(spark, folder)
    months = wh.figures("month_figures")
    new = _first_months(wh.figures("customer_sales")).where("month = first").groupBy("month").agg(F.count("*").alias("new_customers"))
    month = F.col("month")
    kpis = months.join(new, "month", "left").select(
        F.floor(month / 100).cast("int").alias("yr"), (month % 100).cast("int").alias("mth"), "orders", "customers",
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"), F.col("quantity").cast("bigint").alias("quantity"),
        "sales", "gross_profit", rounded_mean(F.col("sales"), F.col("orders"), 2, 2, "decimal(38,2)").alias("avg_order_sales"),
        (F.col("days_to_ship") / F.when(F.col("shipped") > 0, F.col("shipped"))).cast("double").alias("avg_days_to_ship"),
    )
    marts.publish(kpis, folder, "monthly_kpis")
    return marts.read_mart(spark, folder, "monthly_kpis")


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first month buy again in later months, and for how much.

    Reads one stored row per customer and month, not the fact.
    """
    sales = _first_months(warehouse(spark, folder).figures("customer_sales"))
    number = lambda c: F.floor(F.col(c) / 100) * 12 + F.col(c) % 100
    counted = sales.groupBy("first", (number("month") - number("first")).cast("int").alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("sales").cast("decimal(38,2)").alias("sales"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return counted.withColumn("cohort_size", size).select(
        F.make_date(F.floor(F.col("first") / 100).cast("int"), (F.col("first") % 100).cast("int"), F.lit(1)).alias("cohort_month"),
        "months_since", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"), "sales",
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much they bought."""
    fact = warehouse(spark, folder).fact_incremental().where(F.col("customer_id").isNotNull() & F.col("order_date_id").isNotNull())
    customers = warehouse(spark, folder).stored("customer_totals", lambda: fact.groupBy("customer_id").agg(
        day("max(order_date_id)").alias("last_order_date"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,2)").alias("sales")))
    scores = rank_scores(customers, ["last_order_date", "orders", "sales"])
    return customers.select("*", *[s.alias(f"{name}_score") for name, s in zip(("recency", "frequency", "sales"), scores)])


def shipping_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Orders placed, shipped and waiting on every calendar day, and the longest wait.

    The fact is added up to pairs of order and ship day first; all later steps
    work on days. A waiting order counts from its order day to the day before it ships.
    """
    fact = warehouse(spark, folder).fact_incremental().where("order_date_id is not null and ship_date_id is not null")
    pairs = fact.groupBy(day("order_date_id").alias("placed_on"), day("ship_date_id").alias("shipped_on")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    start, last = F.lit(DEFAULT_START), F.date_sub(F.lit(DEFAULT_END), 1)
    event = lambda on, **values: F.struct(on.alias("date_day"), *[
        values.get(c, F.lit(0)).cast("decimal(38,2)" if c == "amount" else "long").alias(c) for c in ("placed", "shipped", "change", "amount")])
    n, sales, waits = F.col("n"), F.col("sales"), F.col("shipped_on") > F.col("placed_on")
    events = pairs.select(F.explode(F.array(
        event(F.col("placed_on"), placed=n), event(F.col("shipped_on"), shipped=n),
        event(F.greatest("placed_on", start), change=F.when(waits, n).otherwise(0), amount=F.when(waits, sales).otherwise(0)),
        event(F.greatest("shipped_on", start), change=F.when(waits, -n).otherwise(0), amount=F.when(waits, -sales).otherwise(0)),
    )).alias("e")).select("e.*").where(F.col("date_day").between(start, last))
    daily = events.groupBy("date_day").agg(*[F.sum(c).alias(c) for c in ("placed", "shipped", "change", "amount")])
    # Of all orders of a day, the one that ships last waits longest.
    until = pairs.where(waits).groupBy("placed_on").agg(F.max("shipped_on").alias("until"))
    first, end = F.greatest("placed_on", start), F.least(F.date_sub("until", 1), last)
    oldest = until.where(first <= end).select("placed_on", F.explode(F.sequence(first, end)).alias("date_day")).groupBy("date_day").agg(
        F.min("placed_on").alias("oldest"))
    so_far = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    days = warehouse(spark, folder).dim_date().select("date_day")
    return days.join(daily, "date_day", "left").join(oldest, "date_day", "left").select(
        "date_day", count("placed"), count("shipped"), F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("long").alias("waiting"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(38,2)").alias("waiting_sales"),
        F.datediff("date_day", "oldest").alias("longest_wait"),
    )


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per category for every calendar day, with 28-day and year-to-date totals and the 28 days a year before.

    Orders are added up per day first, so the windows see one row per category and day.
    """
    sold = warehouse(spark, folder).stored("daily_category_sales", lambda: reports.order_detail(spark, folder).groupBy(
        F.col("order_date").alias("date_day"), "category").agg(F.sum("sales").alias("sales")))
    days = F.explode(F.sequence(F.lit(DEFAULT_START), F.date_sub(F.lit(DEFAULT_END), 1))).alias("date_day")
    every_day = sold.select("category").distinct().select("category", days, F.lit(0).cast("decimal(38,2)").alias("sales"))
    filled = every_day.unionByName(sold.select("category", "date_day", F.col("sales").cast("decimal(38,2)").alias("sales"))).groupBy(
        "category", "date_day").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    by_day = Window.partitionBy("category").orderBy("date_day")
    year = Window.partitionBy("category", F.year("date_day")).orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    totals = filled.select("*", F.sum("sales").over(by_day.rowsBetween(-27, 0)).alias("sales_28d"), F.sum("sales").over(year).alias("sales_ytd"))
    money = lambda c, name: c.cast("decimal(38,2)").alias(name)
    return totals.select(
        "date_day", "category", *[money(F.col(c), c) for c in ("sales", "sales_28d", "sales_ytd")],
        money(F.lag("sales_28d", 364).over(by_day), "sales_28d_last_year"))
