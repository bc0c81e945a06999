"""Queries over the staged views, snapshots, dimensions and the order fact.

Each function takes the Spark session and the folder of raw tables and returns
a DataFrame. Stored models come from the session's warehouse build, so several
queries over one folder share a single build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import session
from starforge.functions.calendar import DEFAULT_END, DEFAULT_START, FIXED_HOLIDAYS, WEEK_HOLIDAYS
from starforge.functions.parse import parse_date, parse_decimal, parse_integer
from starforge.operators import scd2
from starforge.operators.contracts import enforce_contract
from starforge.operators.quality import all_passed, audit
from starforge.plans import staging
from starforge.plans.fact_audit import FACT_NOT_NULL, fact_checks
from starforge.plans.marts import publish, read_mart
from starforge.plans.sql_text import (
    CUSTOMER_SNAPSHOT_SQL, EMPLOYEE_SNAPSHOT_SQL, INCREMENTAL_FACT_SQL, PRODUCT_SNAPSHOT_SQL, STAGED_ORDERS_SELECT,
    TRUE_UPSERT_FACT_SQL, dim_date_sql, history_dim_sql, sql_date, sql_date_key, sql_decimal, sql_integer, sql_key,
)
from starforge.plans.warehouse import FACT_CONTRACT, warehouse
from starforge.sources import tables

# ---- staging ---------------------------------------------------------------


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed and renamed raw order rows, one per raw row."""
    return staging.stage_orders(tables.order_rows(spark, folder))


def stage_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Typed and renamed raw staff rows, one per raw row."""
    return staging.stage_employees(tables.staff_extracts(spark, folder))


# Reference SQL (DuckDB) over the raw tables registered under their names.
STAGE_ORDERS_SQL = STAGED_ORDERS_SELECT

STAGE_EMPLOYEES_SQL = f"""
SELECT {sql_integer('emp_id')} AS emp_id, name AS first_name, surname AS last_name, level, state,
       {sql_integer('age')} AS age, {sql_date('hire_date')} AS hire_date, job_title, status, updated_at, source_file
FROM staff_extracts
"""

QUARANTINE_ORDER_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT row_id, order_id, source_file, '{c}' AS column_name, {c} AS raw_value FROM order_rows "
    f"WHERE {c} IS NOT NULL AND {expr} IS NULL"
    for c, expr in [
        ("row_id", sql_integer("row_id")), ("order_date", sql_date("order_date")),
        ("ship_date", sql_date("ship_date")), ("postal_code", sql_integer("postal_code")),
        ("sales", sql_decimal("sales", 20, 2)), ("quantity", sql_integer("quantity")),
        ("cost_percent", sql_decimal("cost_percent", 3, 2)),
    ]
)

DIM_LOCATION_SQL = f"""
SELECT {sql_key(('country_region', 's'), ('state', 's'), ('city', 's'), ('postal_code', 's'), ('region', 's'))}
         AS location_surr_id, country_region, state, city, postal_code, region
FROM (SELECT DISTINCT country_region, state, city, postal_code, region FROM order_rows)
"""

FACT_ORDERS_FULL_REFRESH_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SELECT}),
kept AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id, order_date, ship_date, ship_mode, sales, quantity, cost_percent
    ORDER BY updated_at ASC NULLS LAST, row_id ASC NULLS FIRST, customer_id ASC NULLS FIRST,
             customer_name ASC NULLS FIRST, emp_id ASC NULLS FIRST, country_region ASC NULLS FIRST,
             city ASC NULLS FIRST, state ASC NULLS FIRST, postal_code ASC NULLS FIRST, region ASC NULLS FIRST,
             product_id ASC NULLS FIRST, category ASC NULLS FIRST, sub_category ASC NULLS FIRST,
             product_name ASC NULLS FIRST, source_file ASC NULLS FIRST) AS rn
  FROM staged
)
SELECT {sql_key(('order_id', 's'), ('order_date', 'date'), ('updated_at', 'timestamp'))} AS fct_primary_key,
       {sql_key(('customer_id', 's'), ('customer_name', 's'))} AS cust_surr_id,
       order_id, ship_mode, {sql_date_key('order_date')} AS order_date_id, {sql_date_key('ship_date')} AS ship_date_id,
       {sql_key(('country_region', 's'), ('state', 's'), ('city', 's'), ('postal_code', 'integer'), ('region', 's'))}
         AS location_surr_id,
       {sql_key(('product_id', 's'), ('category', 's'), ('sub_category', 's'), ('product_name', 's'))} AS prod_surr_id,
       customer_id, emp_id, sales, quantity, cost_percent, updated_at
FROM kept WHERE rn = 1
"""

SNAPSHOT_CUSTOMERS_SQL = f"SELECT customer_id, customer_name, updated_at, valid_from, valid_to FROM ({CUSTOMER_SNAPSHOT_SQL})"
SNAPSHOT_PRODUCTS_SQL = (
    "SELECT product_id, category, sub_category, product_name, updated_at, valid_from, valid_to "
    f"FROM ({PRODUCT_SNAPSHOT_SQL})"
)
DIM_CUSTOMERS_HISTORY_SQL = history_dim_sql(
    CUSTOMER_SNAPSHOT_SQL,
    sql_key(("customer_id", "s"), ("customer_name", "s")) + " AS cust_surr_id",
    ["cust_surr_id", "customer_id", "customer_name", "valid_from", "valid_to", "is_current", "updated_at"],
)
DIM_CUSTOMERS_CURRENT_SQL = (
    "SELECT cust_surr_id, customer_id, customer_name, valid_from, valid_to, updated_at "
    f"FROM ({DIM_CUSTOMERS_HISTORY_SQL}) WHERE is_current = 1"
)
DIM_PRODUCTS_HISTORY_SQL = history_dim_sql(
    PRODUCT_SNAPSHOT_SQL,
    sql_key(("product_id", "s"), ("category", "s"), ("sub_category", "s"), ("product_name", "s")) + " AS prod_surr_id",
    ["prod_surr_id", "product_id", "category", "sub_category", "product_name", "valid_from", "valid_to",
     "is_current", "updated_at"],
)
DIM_PRODUCTS_CURRENT_SQL = (
    "SELECT prod_surr_id, product_id, category, sub_category, product_name, valid_from, valid_to, updated_at "
    f"FROM ({DIM_PRODUCTS_HISTORY_SQL}) WHERE is_current = 1"
)
SNAPSHOT_EMPLOYEES_SQL = f"SELECT * EXCLUDE (opened_seq, closed_seq) FROM ({EMPLOYEE_SNAPSHOT_SQL})"
DIM_EMPLOYEES_HISTORY_SQL = history_dim_sql(
    SNAPSHOT_EMPLOYEES_SQL,
    sql_key(("emp_id", "integer"), ("first_name", "s"), ("last_name", "s")) + " AS emp_surr_id",
    ["emp_surr_id", "emp_id", "first_name", "last_name", "level", "state", "age", "hire_date", "job_title",
     "status", "valid_from", "valid_to", "is_current", "updated_at"],
)
DIM_EMPLOYEES_CURRENT_SQL = (
    "SELECT * EXCLUDE (is_current) "
    f"FROM ({DIM_EMPLOYEES_HISTORY_SQL}) WHERE is_current = 1"
)
DIM_EMPLOYEES_ACTIVE_SQL = f"SELECT * FROM ({DIM_EMPLOYEES_CURRENT_SQL}) WHERE status = 'A'"
KEY_HISTORY_SQL = (
    f"SELECT * FROM ({DIM_CUSTOMERS_HISTORY_SQL}) WHERE customer_id = 'CU-00-000001' ORDER BY valid_from DESC"
)

DIM_DATE_SQL = dim_date_sql(
    DEFAULT_START.isoformat(), DEFAULT_END.isoformat(), FIXED_HOLIDAYS, WEEK_HOLIDAYS,
    "SELECT max(run_ts) FROM build_runs",
)

FACT_ORDERS_INCREMENTAL_SQL = INCREMENTAL_FACT_SQL
FACT_ORDERS_TRUE_UPSERT_SQL = TRUE_UPSERT_FACT_SQL

STAGE_LOCATION_SQL = "SELECT DISTINCT country_region, state, city, postal_code, region FROM order_rows"
STAGE_PRODUCTS_SQL = "SELECT DISTINCT product_id, category, sub_category, product_name, updated_at FROM order_rows"


def stage_location(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw shipping locations, compared exactly."""
    return staging.stage_location(tables.order_rows(spark, folder))


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product tuples per delivery time."""
    return staging.stage_products(tables.order_rows(spark, folder))


# Raw order columns that staging parses, and how each is parsed.
QUARANTINE_PARSERS = {
    "row_id": parse_integer,
    "order_date": parse_date,
    "ship_date": parse_date,
    "postal_code": parse_integer,
    "sales": lambda c: parse_decimal(c, 20, 2),
    "quantity": parse_integer,
    "cost_percent": lambda c: parse_decimal(c, 3, 2),
}


def quarantine_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values that fail the staging casts, one row per failing value, published as ``order_quarantine``.

    One scan: each row builds an array of its failing values, and only those are
    exploded, so clean rows produce nothing.
    """
    raw = warehouse(spark, folder).raw("order_rows")
    failures = F.array(*[
        F.when(F.col(c).isNotNull() & parse(F.col(c)).isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, parse in QUARANTINE_PARSERS.items()
    ])
    failing = (
        raw.select("row_id", "order_id", "source_file", F.filter(failures, lambda x: x.isNotNull()).alias("f"))
        .where(F.size("f") > 0)
        .select("row_id", "order_id", "source_file", F.explode("f").alias("f"))
        .select("row_id", "order_id", "source_file", "f.column_name", "f.raw_value")
    )
    publish(failing, folder, "order_quarantine")
    return read_mart(spark, folder, "order_quarantine")


# ---- snapshots ---------------------------------------------------------------


def snapshot_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of customer names over every build run."""
    v = warehouse(spark, folder).customer_versions()
    return v.select("customer_id", "customer_name", "updated_at", "valid_from", "valid_to")


def snapshot_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of employees over every build run (timestamp strategy, hard deletes)."""
    v = warehouse(spark, folder).employee_versions()
    return v.select(
        "emp_id", "first_name", "last_name", "level", "state", "age", "hire_date", "job_title",
        "status", "updated_at", "valid_from", "valid_to",
    )


def snapshot_products(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of products keyed by id and name over every build run."""
    v = warehouse(spark, folder).product_versions()
    return v.select("product_id", "category", "sub_category", "product_name", "updated_at", "valid_from", "valid_to")


# ---- dimensions --------------------------------------------------------------


def dim_customers_history(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_customers_history()


def dim_customers_current(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_customers_current()


def dim_employees_history(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_employees_history()


def dim_employees_current(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_employees_current()


def dim_employees_active(spark: SparkSession, folder: str) -> DataFrame:
    """Current employees whose status is exactly 'A'."""
    return warehouse(spark, folder).dim_employees_current().where(F.col("status") == "A")


def dim_products_history(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_products_history()


def dim_products_current(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_products_current()


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_location()


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_date()


def key_history(spark: SparkSession, folder: str, customer_id: str = "CU-00-000001") -> DataFrame:
    """One customer's versions, newest first."""
    return scd2.key_history(warehouse(spark, folder).dim_customers_history(), "customer_id", customer_id)


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """A small sample of the raw orders table."""
    return tables.order_rows(spark, folder).limit(n)


# ---- the order fact ------------------------------------------------------------


def fact_orders_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact rebuilt from every raw order row."""
    wh = warehouse(spark, folder)
    return wh._memo("fact_full_refresh", lambda: wh.fact_full_refresh())


def fact_orders_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact after loading run by run over the build schedule."""
    return warehouse(spark, folder).fact_incremental()


def fact_orders_true_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact loaded run by run with order_id as the merge key."""
    return warehouse(spark, folder).fact_true_upsert()


def publish_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the candidate fact and publish it only when every check passes.

    The candidate is the incrementally loaded fact, already stored apart from
    the published table. Its contract is checked, the 17 checks run in two
    scans, and only then is the candidate published as the mart ``fact_orders``;
    on failure the fact published before stays current.
    """
    wh = warehouse(spark, folder)
    candidate = enforce_contract(wh.fact_incremental(), FACT_CONTRACT, "fact_orders")
    report = session.materialize(audit(candidate, fact_checks()), "fact_orders_audit")
    if all_passed(report):
        publish(candidate, folder, "fact_orders")
    return report
