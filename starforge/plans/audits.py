"""Audits and diagnostics: declared checks per layer, foreign keys, contracts,
history integrity, load diagnostics and run logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.parse import integer_or_null
from starforge.operators import quality as q
from starforge.operators import scd2
from starforge.operators.contracts import contract_report
from starforge.operators.dedupe import split_repeated
from starforge.plans import schedule as sched
from starforge.plans import staging
from starforge.plans import models
from starforge.plans.sql_text import (
    CUSTOMER_SNAPSHOT_SQL, EMPLOYEE_SNAPSHOT_SQL, INCREMENTAL_FACT_SQL, LOADED_FULL_REFRESH_SQL, PRODUCT_SNAPSHOT_SQL,
    RUN_FILES_CTE, STAGED_ORDERS_SELECT, sql_date, sql_integer, sql_integer_or_null,
)
from starforge.plans.warehouse import (
    CUSTOMERS_CONTRACT, EMPLOYEES_CONTRACT, FACT_CONTRACT, LOCATION_CONTRACT, PRODUCTS_CONTRACT, warehouse,
)
from starforge.sources import tables

STAGED_NOT_NULL = [
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "emp_id",
    "country_region", "state", "city", "postal_code", "region", "product_id", "category",
    "sub_category", "product_name",
]
# Status codes accepted in staging, and in the published employee dimensions.
STAGED_STATUSES = ["A", "T", "L/A", "SB"]
DIM_STATUSES = ["A", "T", "L/A"]
# Sales regions accepted in the location dimension.
REGIONS = ["East", "West", "Central", "South"]


def staging_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The staged orders checks (19), row-level ones in a single scan."""
    checks = (
        [q.not_null(c) for c in STAGED_NOT_NULL]
        + [q.unique("order_id"), q.positive_value("quantity"), q.positive_value("sales")]
    )
    return q.audit(warehouse(spark, folder).staged_orders(), checks)


def newest_staff_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Staged employee rows of the staff extract that arrived last."""
    wh = warehouse(spark, folder)
    staged = wh.staged_employees()
    files = staged.select(F.col("source_file").alias("path")).distinct().join(
        wh.raw("staged_files").select("path", "modification_time"), "path"
    )
    newest = files.orderBy(F.col("modification_time").desc(), F.col("path").desc()).limit(1)
    return staged.join(newest.select(F.col("path").alias("source_file")), "source_file")


def staff_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The staged employees checks (8) on the newest staff extract."""
    checks = (
        [q.not_null(c) for c in ["emp_id", "first_name", "last_name", "age", "hire_date", "status"]]
        + [q.unique("emp_id"), q.accepted_values("status", STAGED_STATUSES)]
    )
    return q.audit(newest_staff_extract(spark, folder), checks)


def location_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null checks on the distinct staged locations (5)."""
    locs = staging.stage_location(tables.order_rows(spark, folder))
    return q.audit(locs, [q.not_null(c) for c in staging.LOCATION_COLUMNS])


def dim_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The declared checks of every published dimension (73)."""
    wh = warehouse(spark, folder)
    dims = {
        "dim_customers_history": wh.dim_customers_history(),
        "dim_employees_history": wh.dim_employees_history(),
        "dim_products_history": wh.dim_products_history(),
        "dim_location": wh.dim_location(),
        "dim_employees_current": wh.dim_employees_current(),
        "dim_products_current": wh.dim_products_current(),
        "dim_date": wh.dim_date(),
    }
    skip = {"dim_employees_current": {"updated_at"}, "dim_products_current": {"updated_at"}, "dim_date": {"date_day"}}
    extra = {
        "dim_employees_current": [q.unique("emp_surr_id"), q.unique("emp_id"), q.accepted_values("status", DIM_STATUSES)],
        "dim_employees_history": [q.accepted_values("status", DIM_STATUSES)],
        "dim_products_current": [q.unique("prod_surr_id")],
        "dim_location": [q.unique("location_surr_id"), q.accepted_values("region", REGIONS)],
        "dim_date": [q.unique("date_id")],
    }
    reports = []
    for name, df in dims.items():
        checks = [q.not_null(c, table=name) for c in df.columns if c not in skip.get(name, set())]
        checks += [q.Check(c.kind, c.column, c.values, table=name) for c in extra.get(name, [])]
        reports.append(q.audit(df, checks, with_table=True))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def fact_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan counts of the fact's seven foreign keys, from one count of the fact's key values."""
    wh = warehouse(spark, folder)
    fact = wh.fact_incremental().withColumn("__emp_key", integer_or_null(F.col("emp_id")))
    cust = wh.dim_customers_current()
    dates = wh.dim_date().select("date_id")
    rels = [
        ("cust_surr_id", "cust_surr_id", "dim_customers_current.cust_surr_id", cust.select("cust_surr_id")),
        ("customer_id", "customer_id", "dim_customers_current.customer_id", cust.select("customer_id")),
        ("order_date_id", "order_date_id", "dim_date.date_id", dates),
        ("ship_date_id", "ship_date_id", "dim_date.date_id", dates),
        ("location_surr_id", "location_surr_id", "dim_location.location_surr_id", wh.dim_location().select("location_surr_id")),
        ("prod_surr_id", "prod_surr_id", "dim_products_current.prod_surr_id", wh.dim_products_current().select("prod_surr_id")),
        ("emp_id", "__emp_key", "dim_employees_current.emp_id", wh.dim_employees_current().select("emp_id")),
    ]
    # Rows per key value first: the joins then see each value once, however large the fact is.
    keys = fact.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("rel"), F.col(key).cast("string").alias("key"), F.col(col).isNotNull().alias("present"))
        for i, (col, key, _, _) in enumerate(rels)
    ])).alias("k")).select("k.*").where("present").groupBy("rel", "key").agg(F.count(F.lit(1)).alias("n"))
    parents = reduce(DataFrame.union, [
        parent.select(F.lit(i).alias("rel"), F.col(parent.columns[0]).cast("string").alias("key")) for i, (_, _, _, parent) in enumerate(rels)
    ])
    orphans = keys.join(parents, ["rel", "key"], "left_anti").groupBy("rel").agg(F.sum("n").alias("failures"))
    named = spark.createDataFrame([(i, col, name) for i, (col, _, name, _) in enumerate(rels)], "rel int, column_name string, parent string")
    failures = F.coalesce("failures", F.lit(0)).cast("bigint")
    return named.join(orphans, "rel", "left").select(
        "column_name", "parent", failures.alias("failures"), (failures == 0).alias("passed")
    )


def contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each contracted mart's produced columns and types against its contract.

    The plans are compared as they are before the contract is enforced, so drift
    shows here while the write refuses the table.
    """
    wh = warehouse(spark, folder)
    return contract_report(spark, {
        "fact_orders_full_refresh": (wh.full_refresh_rows(), FACT_CONTRACT),
        "dim_customers_history": (wh.customers_history_rows(), CUSTOMERS_CONTRACT),
        "dim_employees_history": (wh.employees_history_rows(), EMPLOYEES_CONTRACT),
        "dim_products_history": (wh.products_history_rows(), PRODUCTS_CONTRACT),
        "dim_location": (wh.location_rows(), LOCATION_CONTRACT),
    })


def ship_before_order(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders shipped before they were ordered (a custom predicate check)."""
    staged = warehouse(spark, folder).staged_orders()
    bad = staged.where(q.violation_condition(q.Check(
        "predicate", "ship_date",
        predicate=F.col("ship_date").isNotNull() & F.col("order_date").isNotNull() & (F.col("ship_date") < F.col("order_date")),
    )))
    return bad.select(
        "row_id", "order_id", "order_date", "ship_date", "source_file",
        F.datediff("order_date", "ship_date").cast("int").alias("days_early"),
    )


def history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Broken validity in the three histories: extra open versions, overlaps,
    inverted intervals. One window pass per history, partitioned by key."""
    wh = warehouse(spark, folder)
    inputs = [
        ("snapshot_customers", wh.customer_versions(), F.col("customer_id")),
        ("snapshot_employees", wh.employee_versions(), F.col("emp_id").cast("string")),
        ("snapshot_products", wh.product_versions(), F.concat_ws("|", "product_id", "product_name")),
    ]
    out = None
    for table, versions, key in inputs:
        rows = scd2.validity_problems(versions.select(key.alias("natural_key"), "valid_from", "valid_to"), "natural_key")
        rows = rows.select(F.lit(table).alias("table_name"), "natural_key", "problem", "valid_from")
        out = rows if out is None else out.unionByName(rows)
    return out


def restated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered with more than one update time."""
    staged = warehouse(spark, folder).staged_orders().where(
        F.col("order_id").isNotNull() & F.col("updated_at").isNotNull()
    )
    return (
        staged.groupBy("order_id")
        .agg(
            F.count_distinct("updated_at").alias("versions"),
            F.count(F.lit(1)).alias("rows"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
            F.coalesce(F.min("sales") < F.max("sales"), F.lit(False)).alias("sales_changed"),
        )
        .where(F.col("versions") >= 2)
    )


def source_freshness(spark: SparkSession, folder: str, as_of: str = "2021-04-02 00:00:00") -> DataFrame:
    """Warn when the newest raw order update is over 24 hours older than ``as_of``."""
    return q.freshness(tables.order_rows(spark, folder), "updated_at", as_of)


# Reference SQL (DuckDB) over the raw tables registered under their names.
LIST_STAGE_SQL = """
SELECT f.path, f.feed, f.length, f.modification_time,
       coalesce(f.path IN (SELECT source_file FROM order_rows WHERE source_file IS NOT NULL
                           UNION SELECT source_file FROM staff_extracts WHERE source_file IS NOT NULL), false) AS loaded
FROM staged_files f
"""

SOURCE_FRESHNESS_SQL = """
WITH m AS (SELECT max(updated_at) AS max_updated_at FROM order_rows)
SELECT max_updated_at,
       CAST((epoch_us(TIMESTAMP '2021-04-02 00:00:00') - epoch_us(max_updated_at)) // 1000000 AS BIGINT) AS age_seconds,
       CASE WHEN max_updated_at IS NULL
              OR (epoch_us(TIMESTAMP '2021-04-02 00:00:00') - epoch_us(max_updated_at)) // 1000000 > 86400
            THEN 'warn' ELSE 'pass' END AS status
FROM m
"""

LOCATION_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT country_region, state, city, postal_code, region FROM order_rows),
c AS (
  SELECT 'country_region' AS column_name, count(*) FILTER (WHERE country_region IS NULL) AS failures FROM t
  UNION ALL SELECT 'state', count(*) FILTER (WHERE state IS NULL) FROM t
  UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM t
  UNION ALL SELECT 'postal_code', count(*) FILTER (WHERE postal_code IS NULL) FROM t
  UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM t
)
SELECT 'not_null' AS check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c
"""

DUPLICATE_DELIVERIES_SQL = """
WITH files AS (
  SELECT source_file, dense_rank() OVER (ORDER BY s.modification_time NULLS LAST, source_file) AS file_rank
  FROM (SELECT DISTINCT source_file FROM order_rows) d
  LEFT JOIN (SELECT path, modification_time FROM staged_files) s ON s.path = d.source_file
),
per_file AS (
  SELECT r.row_id, r.order_id, r.order_date, r.ship_date, r.ship_mode, r.customer_id, r.customer_name,
         r.sales_agent_id, r.country_region, r.city, r.state, r.postal_code, r.region, r.product_id,
         r.category, r.sub_category, r.product_name, r.sales, r.quantity, r.cost_percent, r.updated_at,
         r.source_file, count(*) AS n
  FROM order_rows r GROUP BY ALL
),
ranked AS (
  SELECT p.*, f.file_rank,
         min(f.file_rank) OVER (PARTITION BY row_id, order_id, order_date, ship_date, ship_mode, customer_id,
           customer_name, sales_agent_id, country_region, city, state, postal_code, region, product_id, category,
           sub_category, product_name, sales, quantity, cost_percent, updated_at) AS first_rank
  FROM per_file p JOIN files f USING (source_file)
)
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS repeated_in_file,
       CAST(sum(CASE WHEN first_rank < file_rank THEN n ELSE 0 END) AS BIGINT) AS redelivered
FROM ranked GROUP BY source_file
"""


def _audit_sql(source: str, checks: list[tuple[str, str, str]]) -> str:
    """DuckDB SQL of an audit report over ``source`` (a SELECT): (check, column, argument)."""
    parts = []
    for check, col, arg in checks:
        if check == "not_null":
            failures = f"(SELECT count(*) FROM src WHERE {col} IS NULL)"
        elif check == "unique":
            failures = f"(SELECT count(*) FROM (SELECT {col} FROM src WHERE {col} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
        elif check == "positive_value":
            failures = f"(SELECT count(*) FROM src WHERE {col} <= 0)"
        else:
            failures = f"(SELECT count(*) FROM src WHERE {col} IS NOT NULL AND {col} NOT IN ({arg}))"
        parts.append(f"SELECT '{check}' AS check_name, '{col}' AS column_name, CAST({failures} AS BIGINT) AS failures")
    return (f"WITH src AS ({source}), report AS (" + " UNION ALL ".join(parts) + ") "
            "SELECT check_name, column_name, failures, failures = 0 AS passed FROM report")


STAGING_AUDIT_SQL = _audit_sql(
    STAGED_ORDERS_SELECT,
    [("not_null", c, "") for c in STAGED_NOT_NULL]
    + [("unique", "order_id", ""), ("positive_value", "quantity", ""), ("positive_value", "sales", "")],
)

STAFF_AUDIT_SQL = _audit_sql(
    f"""SELECT {sql_integer('emp_id')} AS emp_id, name AS first_name, surname AS last_name,
               {sql_integer('age')} AS age, {sql_date('hire_date')} AS hire_date, status
        FROM staff_extracts
        WHERE source_file = (SELECT path FROM staged_files WHERE path IN (SELECT source_file FROM staff_extracts)
                             ORDER BY modification_time DESC, path DESC LIMIT 1)""",
    [("not_null", c, "") for c in ["emp_id", "first_name", "last_name", "age", "hire_date", "status"]]
    + [("unique", "emp_id", ""), ("accepted_values", "status", ", ".join(f"'{v}'" for v in STAGED_STATUSES))],
)

LATE_ARRIVALS_SQL = """
WITH runs AS (SELECT run_id, run_ts, mode, row_number() OVER (ORDER BY run_ts, run_id) AS seq FROM build_runs),
files AS (SELECT f.path, (SELECT min(r.seq) FROM runs r WHERE r.run_ts >= f.modification_time) AS load_seq
          FROM staged_files f),
loaded AS (SELECT o.updated_at, f.load_seq FROM order_rows o JOIN files f ON f.path = o.source_file
           WHERE f.load_seq IS NOT NULL),
marks AS (SELECT r.seq, (SELECT max(x.updated_at) FROM loaded x WHERE x.load_seq < r.seq) AS mark FROM runs r)
SELECT r.run_id, r.run_ts, r.mode, CAST(count(x.load_seq) AS BIGINT) AS new_rows,
       CAST(count(x.load_seq) FILTER (WHERE m.mark IS NOT NULL AND (x.updated_at IS NULL OR x.updated_at < m.mark))
            AS BIGINT) AS late_rows,
       m.mark
FROM runs r JOIN marks m ON m.seq = r.seq LEFT JOIN loaded x ON x.load_seq = r.seq
GROUP BY r.run_id, r.run_ts, r.mode, m.mark
"""

PRODUCT_KEY_SPLITS_SQL = f"""
SELECT product_id, count(DISTINCT product_name) AS names, count(*) AS versions,
       count(DISTINCT CASE WHEN valid_to IS NULL THEN product_name END) AS open_keys
FROM ({PRODUCT_SNAPSHOT_SQL}) GROUP BY product_id HAVING count(DISTINCT product_name) >= 2
"""


def _integrity_sql(table: str, snapshot_sql: str, key_sql: str) -> str:
    return f"""
SELECT '{table}' AS table_name, natural_key, problem, valid_from FROM (
  SELECT natural_key, valid_from,
         unnest([CASE WHEN valid_to IS NULL AND open_rank > 1 THEN 'open' END,
                 CASE WHEN same_start > 1 OR prev_end > valid_from THEN 'overlap' END,
                 CASE WHEN valid_to < valid_from THEN 'inverted' END]) AS problem
  FROM (
    SELECT natural_key, valid_from, valid_to,
           max(coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59')) OVER (
             PARTITION BY natural_key ORDER BY valid_from ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end,
           count(*) OVER (PARTITION BY natural_key, valid_from) AS same_start,
           row_number() OVER (PARTITION BY natural_key, valid_to IS NULL ORDER BY valid_from) AS open_rank
    FROM (SELECT {key_sql} AS natural_key, valid_from, valid_to FROM ({snapshot_sql}))
  )
) WHERE problem IS NOT NULL
"""


HISTORY_INTEGRITY_SQL = "\nUNION ALL\n".join([
    _integrity_sql("snapshot_customers", CUSTOMER_SNAPSHOT_SQL, "customer_id"),
    _integrity_sql("snapshot_employees", EMPLOYEE_SNAPSHOT_SQL, "CAST(emp_id AS VARCHAR)"),
    _integrity_sql("snapshot_products", PRODUCT_SNAPSHOT_SQL, "product_id || '|' || product_name"),
])

_RELATIONSHIPS = [
    ("cust_surr_id", "cust_surr_id", "dim_customers_current", "cust_surr_id"),
    ("customer_id", "customer_id", "dim_customers_current", "customer_id"),
    ("order_date_id", "order_date_id", "dim_date", "date_id"),
    ("ship_date_id", "ship_date_id", "dim_date", "date_id"),
    ("location_surr_id", "location_surr_id", "dim_location", "location_surr_id"),
    ("prod_surr_id", "prod_surr_id", "dim_products_current", "prod_surr_id"),
    ("emp_id", "ek", "dim_employees_current", "emp_id"),
]

FACT_RELATIONSHIPS_SQL = f"""
WITH f AS MATERIALIZED (SELECT *, {sql_integer_or_null('emp_id')} AS ek FROM ({INCREMENTAL_FACT_SQL})),
dim_customers_current AS MATERIALIZED ({models.DIM_CUSTOMERS_CURRENT_SQL}),
dim_date AS MATERIALIZED ({models.DIM_DATE_SQL}),
dim_location AS MATERIALIZED ({models.DIM_LOCATION_SQL}),
dim_products_current AS MATERIALIZED ({models.DIM_PRODUCTS_CURRENT_SQL}),
dim_employees_current AS MATERIALIZED ({models.DIM_EMPLOYEES_CURRENT_SQL}),
r AS (""" + " UNION ALL ".join(
    f"SELECT '{col}' AS column_name, '{table}.{pcol}' AS parent, CAST(count(*) FILTER (WHERE f.{col} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {table} p WHERE p.{pcol} = f.{key})) AS BIGINT) AS failures FROM f"
    for col, key, table, pcol in _RELATIONSHIPS
) + """)
SELECT column_name, parent, failures, failures = 0 AS passed FROM r
"""

PUBLISH_FACT_ORDERS_SQL = _audit_sql(
    INCREMENTAL_FACT_SQL,
    [("not_null", c, "") for c in models.FACT_NOT_NULL]
    + [("unique", "fct_primary_key", ""), ("unique", "order_id", ""),
       ("positive_value", "sales", ""), ("positive_value", "quantity", "")],
)

FACT_RECONCILIATION_SQL = f"""
WITH actual AS MATERIALIZED ({INCREMENTAL_FACT_SQL}),
expected AS MATERIALIZED ({LOADED_FULL_REFRESH_SQL})
SELECT 'missing' AS side, * FROM (SELECT * FROM expected EXCEPT ALL SELECT * FROM actual)
UNION ALL
SELECT 'unexpected' AS side, * FROM (SELECT * FROM actual EXCEPT ALL SELECT * FROM expected)
"""

def _dim_audit_sql() -> str:
    current = {
        "dim_employees_current": [c for c, _ in EMPLOYEES_CONTRACT if c != "is_current"],
        "dim_products_current": [c for c, _ in PRODUCTS_CONTRACT if c != "is_current"],
    }
    tables_sql = {
        "dim_customers_history": (models.DIM_CUSTOMERS_HISTORY_SQL, [c for c, _ in CUSTOMERS_CONTRACT]),
        "dim_employees_history": (models.DIM_EMPLOYEES_HISTORY_SQL, [c for c, _ in EMPLOYEES_CONTRACT]),
        "dim_products_history": (models.DIM_PRODUCTS_HISTORY_SQL, [c for c, _ in PRODUCTS_CONTRACT]),
        "dim_location": (models.DIM_LOCATION_SQL, [c for c, _ in LOCATION_CONTRACT]),
        "dim_employees_current": (models.DIM_EMPLOYEES_CURRENT_SQL, current["dim_employees_current"]),
        "dim_products_current": (models.DIM_PRODUCTS_CURRENT_SQL, current["dim_products_current"]),
        "dim_date": (models.DIM_DATE_SQL, ["date_id", "date_day", "yr", "quarter_of_yr", "mth", "wk_of_yr", "day_of_wk",
                                           "day_name", "weekend_flag", "holiday_flag", "refreshed_at"]),
    }
    skip = {"dim_employees_current": {"updated_at"}, "dim_products_current": {"updated_at"}, "dim_date": {"date_day"}}
    statuses = ", ".join(f"'{v}'" for v in DIM_STATUSES)
    regions = ", ".join(f"'{v}'" for v in REGIONS)
    extra = {
        "dim_employees_current": [("unique", "emp_surr_id", ""), ("unique", "emp_id", ""),
                                  ("accepted_values", "status", statuses)],
        "dim_employees_history": [("accepted_values", "status", statuses)],
        "dim_products_current": [("unique", "prod_surr_id", "")],
        "dim_location": [("unique", "location_surr_id", ""), ("accepted_values", "region", regions)],
        "dim_date": [("unique", "date_id", "")],
    }
    ctes, parts = [], []
    for table, (sql, cols) in tables_sql.items():
        ctes.append(f"{table} AS MATERIALIZED ({sql})")
        checks = [("not_null", c, "") for c in cols if c not in skip.get(table, set())] + extra.get(table, [])
        for check, col, arg in checks:
            if check == "not_null":
                failures = f"(SELECT count(*) FROM {table} WHERE {col} IS NULL)"
            elif check == "unique":
                failures = (f"(SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
                            f"GROUP BY 1 HAVING count(*) > 1))")
            else:
                failures = f"(SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN ({arg}))"
            parts.append(f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{col}' AS column_name, "
                         f"CAST({failures} AS BIGINT) AS failures")
    return ("WITH " + ",\n".join(ctes) + ",\nreport AS (" + "\nUNION ALL ".join(parts) + ")\n"
            "SELECT table_name, check_name, column_name, failures, failures = 0 AS passed FROM report")


DIM_AUDIT_SQL = _dim_audit_sql()

SNAPSHOT_RUN_LOG_SQL = f"""
WITH {RUN_FILES_CTE},
v AS (
  SELECT 'customers' AS snapshot, o.seq AS opened_seq, c.seq AS closed_seq
  FROM ({CUSTOMER_SNAPSHOT_SQL}) s JOIN runs o ON o.run_ts = s.valid_from LEFT JOIN runs c ON c.run_ts = s.valid_to
  UNION ALL
  SELECT 'products', o.seq, c.seq
  FROM ({PRODUCT_SNAPSHOT_SQL}) s JOIN runs o ON o.run_ts = s.valid_from LEFT JOIN runs c ON c.run_ts = s.valid_to
  UNION ALL
  SELECT 'employees', opened_seq, closed_seq FROM ({EMPLOYEE_SNAPSHOT_SQL})
),
grid AS (SELECT r.seq, r.run_id, n.snapshot FROM runs r,
         (VALUES ('customers'), ('employees'), ('products')) n(snapshot))
SELECT g.run_id, g.snapshot,
       CAST(count(*) FILTER (WHERE v.opened_seq = g.seq) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE v.closed_seq = g.seq) AS BIGINT) AS closed,
       CAST(count(*) FILTER (WHERE v.opened_seq <= g.seq AND (v.closed_seq IS NULL OR v.closed_seq > g.seq))
            AS BIGINT) AS open_after
FROM grid g LEFT JOIN v ON v.snapshot = g.snapshot
GROUP BY g.run_id, g.snapshot
"""

SHIP_BEFORE_ORDER_SQL = f"""
SELECT row_id, order_id, order_date, ship_date, source_file, CAST(order_date - ship_date AS INTEGER) AS days_early
FROM ({STAGED_ORDERS_SELECT})
WHERE ship_date IS NOT NULL AND order_date IS NOT NULL AND ship_date < order_date
"""

RESTATED_ORDERS_SQL = """
WITH staged AS (
  SELECT order_id, updated_at,
         CASE WHEN regexp_full_match(trim(sales), '[+-]?[0-9]+([.][0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(sales) AS DECIMAL(38,18)), 2) AS DECIMAL(20,2)) END AS sales
  FROM order_rows
  WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT order_id, count(DISTINCT updated_at) AS versions, count(*) AS rows,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
       count(DISTINCT sales) > 1 AS sales_changed
FROM staged GROUP BY order_id HAVING count(DISTINCT updated_at) >= 2
"""


def list_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Staged files with size and arrival, and whether a raw table already holds their rows."""
    files = tables.staged_files(spark, folder)
    loaded = (
        tables.order_rows(spark, folder).select(F.col("source_file").alias("path"))
        .union(tables.staff_extracts(spark, folder).select(F.col("source_file").alias("path")))
        .distinct()
        .withColumn("loaded", F.lit(True))
    )
    return files.join(loaded, "path", "left").select(
        "path", "feed", "length", "modification_time", F.coalesce("loaded", F.lit(False)).alias("loaded")
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, newly loaded order rows below the high-water mark of earlier loads."""
    wh = warehouse(spark, folder)
    runs = wh.runs
    rows = sched.with_load_run(wh.raw("order_rows").select("updated_at", "source_file"), wh.file_loads())
    per_run = rows.groupBy(F.col("load_seq").alias("seq")).agg(F.max("updated_at").alias("__max"))
    run_df = sched.runs_frame(spark, runs)
    # One row per run: the window sees the schedule, not the data.
    before = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    seq_marks = run_df.join(per_run, "seq", "left").select("seq", F.max("__max").over(before).alias("mark"))
    counted = rows.join(seq_marks.select(F.col("seq").alias("load_seq"), "mark"), "load_seq").groupBy("load_seq").agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.count_if(F.col("mark").isNotNull() & (F.col("updated_at").isNull() | (F.col("updated_at") < F.col("mark")))).alias("late_rows"),
    )
    return run_df.join(seq_marks, "seq").join(counted.withColumnRenamed("load_seq", "seq"), "seq", "left").select(
        "run_id", "run_ts", "mode",
        F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        "mark",
    )


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per order drop file, rows repeated inside it and rows re-delivered from an earlier file.

    Only rows that may have copies are compared; the others are just counted.
    """
    files = tables.staged_files(spark, folder).select(F.col("path").alias("source_file"), "modification_time")
    cols = tables.RAW_ORDER_COLUMNS
    copies, single = split_repeated(tables.order_rows(spark, folder).select(*cols, "source_file"), cols)
    per_file = copies.groupBy(*cols, "source_file").agg(F.count(F.lit(1)).alias("__n"))
    per_file = per_file.join(files, "source_file", "left").withColumn(
        "__order", F.struct(F.col("modification_time").isNull(), "modification_time", "source_file")
    )
    first_seen = F.min("__order").over(Window.partitionBy(*cols))
    flagged = per_file.withColumn("__first", first_seen)
    compared = flagged.groupBy("source_file").agg(
        F.sum("__n").alias("rows"),
        F.sum(F.col("__n") - 1).alias("repeated_in_file"),
        F.sum(F.when(F.col("__first") < F.col("__order"), F.col("__n")).otherwise(0)).alias("redelivered"),
    )
    alone = single.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).select(
        "source_file", "rows", F.lit(0).alias("repeated_in_file"), F.lit(0).alias("redelivered"))
    return compared.unionByName(alone).groupBy("source_file").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "repeated_in_file", "redelivered")])


def product_key_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose history splits into several keys because their name changed."""
    v = warehouse(spark, folder).product_versions()
    return (
        v.groupBy("product_id")
        .agg(
            F.count_distinct("product_name").alias("names"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct(F.when(F.col("valid_to").isNull(), F.col("product_name"))).alias("open_keys"),
        )
        .where(F.col("names") >= 2)
    )


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Bag difference between the incremental fact and a full refresh of the
    lines loaded by the last run."""
    wh = warehouse(spark, folder)
    expected = wh.fact_full_refresh(seq=wh.runs[-1].seq) if wh.runs else wh.fact_full_refresh()
    cols = [c for c, _ in FACT_CONTRACT]
    return q.diff_rows(wh.fact_incremental(), expected, cols)


def snapshot_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and snapshot: versions opened, versions closed, open versions after."""
    wh = warehouse(spark, folder)
    events = None
    for name, versions in [
        ("customers", wh.customer_versions()),
        ("employees", wh.employee_versions()),
        ("products", wh.product_versions()),
    ]:
        opened = versions.select(F.lit(name).alias("snapshot"), F.col("opened_seq").alias("seq"),
                                 F.lit(1).alias("ins"), F.lit(0).alias("cls"))
        closed = versions.where(F.col("closed_seq").isNotNull()).select(
            F.lit(name).alias("snapshot"), F.col("closed_seq").alias("seq"), F.lit(0).alias("ins"), F.lit(1).alias("cls"))
        part = opened.unionByName(closed)
        events = part if events is None else events.unionByName(part)
    per_run = events.groupBy("snapshot", "seq").agg(F.sum("ins").alias("inserted"), F.sum("cls").alias("closed"))
    grid = spark.createDataFrame(
        [(r.seq, r.run_id, s) for r in wh.runs for s in ("customers", "employees", "products")],
        "seq int, run_id long, snapshot string",
    )
    j = grid.join(per_run, ["snapshot", "seq"], "left").select(
        "run_id", "snapshot", "seq",
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
    )
    running = Window.partitionBy("snapshot").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return j.select(
        "run_id", "snapshot", "inserted", "closed",
        F.sum(F.col("inserted") - F.col("closed")).over(running).cast("bigint").alias("open_after"),
    )


def fact_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rebuild or increment, the mark used and the rows in and out of the fact."""
    rows = warehouse(spark, folder).load_log()
    return spark.createDataFrame(
        rows,
        "run_id bigint, mode string, rebuilt boolean, mark timestamp_ntz, candidates bigint, kept bigint, "
        "replaced bigint, fact_rows bigint",
    )
