"""SQL text of the staging rules, for reference queries run in DuckDB.

The same parsing rules as ``functions.parse``, written as DuckDB SQL
expressions over a column name, so reference SQL can state staged values
independently of Spark.
"""

from __future__ import annotations

# Placeholder hashed in place of a NULL value (as in functions.keys).
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def sql_number(col: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim({col}) AS DECIMAL(38,18)) END)"


def sql_integer(col: str) -> str:
    return f"TRY_CAST(round({sql_number(col)}, 0) AS BIGINT)"


def sql_decimal(col: str, precision: int, scale: int) -> str:
    return f"TRY_CAST(round({sql_number(col)}, {scale}) AS DECIMAL({precision},{scale}))"


def sql_date(col: str) -> str:
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE)"
        f" WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)"
    )


def sql_key_text(col: str, kind: str = "string") -> str:
    if kind == "timestamp":
        text = f"strftime({col}, '%Y-%m-%d %H:%M:%S.%g')"
    elif kind == "date":
        text = f"strftime({col}, '%Y-%m-%d')"
    elif kind == "integer":
        text = f"CAST({col} AS VARCHAR)"
    else:
        text = col
    return f"coalesce({text}, '{NULL_TOKEN}')"


def sql_key(*cols: tuple[str, str]) -> str:
    return "md5(concat_ws('-', " + ", ".join(sql_key_text(c, k) for c, k in cols) + "))"


def sql_date_key(col: str) -> str:
    return f"CAST(year({col}) * 10000 + month({col}) * 100 + day({col}) AS INTEGER)"


def staged_orders_select(source: str) -> str:
    """The staging rules over a relation with the raw order columns."""
    return f"""
SELECT {sql_integer('row_id')} AS row_id, order_id, {sql_date('order_date')} AS order_date,
       {sql_date('ship_date')} AS ship_date, ship_mode, customer_id, customer_name, sales_agent_id AS emp_id,
       country_region, city, state, {sql_integer('postal_code')} AS postal_code, region, product_id, category,
       sub_category, product_name, {sql_decimal('sales', 20, 2)} AS sales, {sql_integer('quantity')} AS quantity,
       {sql_decimal('cost_percent', 3, 2)} AS cost_percent, updated_at, source_file
FROM {source}
"""


STAGED_ORDERS_SELECT = staged_orders_select("order_rows")


RUN_FILES_CTE = """runs AS (SELECT run_id, run_ts, mode, row_number() OVER (ORDER BY run_ts, run_id) AS seq FROM build_runs),
files AS (SELECT f.path, (SELECT min(r.seq) FROM runs r WHERE r.run_ts >= f.modification_time) AS load_seq
          FROM staged_files f)"""


def check_snapshot_sql(keys: list[str], payload: list[str], watched: list[str], order: str) -> str:
    """History of a check-strategy snapshot over the order lines, in DuckDB SQL.

    For every key and run that loads lines of it, a lateral top-1 finds the
    preferred line among all lines loaded so far; a version starts wherever the
    watched columns differ from the previous such run.
    """
    k = ", ".join(keys)
    match = " AND ".join(f"l.{c} = rk.{c}" for c in keys)
    not_null = " AND ".join(f"o.{c} IS NOT NULL" for c in keys)
    changed = " OR ".join(f"prev_{c} IS DISTINCT FROM {c}" for c in watched)
    return f"""
WITH {RUN_FILES_CTE},
lines AS (SELECT {", ".join("o." + c for c in keys + payload)}, f.load_seq
          FROM order_rows o JOIN files f ON f.path = o.source_file
          WHERE f.load_seq IS NOT NULL AND {not_null}),
run_keys AS (SELECT DISTINCT {k}, load_seq FROM lines),
best AS (
  SELECT {", ".join("rk." + c for c in keys)}, rk.load_seq, {", ".join("b." + c for c in payload)}
  FROM run_keys rk, LATERAL (
    SELECT {", ".join("l." + c for c in payload)} FROM lines l
    WHERE {match} AND l.load_seq <= rk.load_seq ORDER BY {order} LIMIT 1) b
),
chg AS (SELECT *, {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in watched)}, lag(load_seq) OVER w AS prev_seq
        FROM best WINDOW w AS (PARTITION BY {k} ORDER BY load_seq)),
starts AS (SELECT * FROM chg WHERE prev_seq IS NULL OR {changed})
SELECT {", ".join("s." + c for c in keys + payload)}, r.run_ts AS valid_from,
       lead(r.run_ts) OVER (PARTITION BY {", ".join("s." + c for c in keys)} ORDER BY s.load_seq) AS valid_to
FROM starts s JOIN runs r ON r.seq = s.load_seq
"""


CUSTOMER_SNAPSHOT_SQL = check_snapshot_sql(
    ["customer_id"], ["customer_name", "updated_at"], ["customer_name"],
    "l.updated_at DESC NULLS LAST, l.customer_name ASC NULLS FIRST",
)
PRODUCT_SNAPSHOT_SQL = check_snapshot_sql(
    ["product_id", "product_name"], ["category", "sub_category", "updated_at"], ["category", "sub_category"],
    "l.updated_at DESC NULLS LAST, l.category ASC NULLS FIRST, l.sub_category ASC NULLS FIRST",
)

OPEN_END_SQL = "TIMESTAMP '2099-12-31 00:00:00'"


def history_dim_sql(snapshot_sql: str, key_sql: str, columns: list[str]) -> str:
    """A history dimension over a snapshot: hash key, sentinel end and current flag."""
    cols = ", ".join(columns)
    return f"""
WITH snap AS ({snapshot_sql}),
dim AS (SELECT {key_sql}, *, coalesce(valid_to, {OPEN_END_SQL}) AS end_at,
               CAST(valid_to IS NULL AS INTEGER) AS is_current FROM snap)
SELECT {cols} FROM (SELECT * EXCLUDE (valid_to), end_at AS valid_to FROM dim)
"""


EMPLOYEE_COLUMNS = ["first_name", "last_name", "level", "state", "age", "hire_date", "job_title", "status"]

EMPLOYEE_SNAPSHOT_SQL = f"""
WITH {RUN_FILES_CTE},
staff_files AS (SELECT DISTINCT source_file AS path FROM staff_extracts),
loaded AS (SELECT f.path, f.load_seq, s.modification_time
           FROM files f JOIN staff_files USING (path) JOIN staged_files s USING (path)
           WHERE f.load_seq IS NOT NULL),
newest AS (SELECT path, load_seq FROM (
             SELECT *, row_number() OVER (PARTITION BY load_seq ORDER BY modification_time DESC, path DESC) AS rn
             FROM loaded) WHERE rn = 1),
epochs AS (SELECT n.path, n.load_seq AS seq, r.run_ts, row_number() OVER (ORDER BY n.load_seq) AS epoch
           FROM newest n JOIN runs r ON r.seq = n.load_seq),
staged AS (SELECT {sql_integer('emp_id')} AS emp_id, name AS first_name, surname AS last_name, level, state,
                  {sql_integer('age')} AS age, {sql_date('hire_date')} AS hire_date, job_title, status, updated_at,
                  source_file
           FROM staff_extracts),
obs AS (SELECT * FROM (
          SELECT e.epoch, s.* EXCLUDE (source_file),
                 row_number() OVER (PARTITION BY s.emp_id, e.epoch ORDER BY s.updated_at DESC,
                   {", ".join(f"s.{c} ASC NULLS FIRST" for c in EMPLOYEE_COLUMNS)}) AS rn
          FROM staged s JOIN epochs e ON e.path = s.source_file
          WHERE s.emp_id IS NOT NULL AND s.updated_at IS NOT NULL) WHERE rn = 1),
streaks AS (SELECT *, epoch - row_number() OVER (PARTITION BY emp_id ORDER BY epoch) AS streak FROM obs),
flagged AS (SELECT *,
              max(updated_at) OVER (PARTITION BY emp_id, streak ORDER BY epoch
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
              max(epoch) OVER (PARTITION BY emp_id, streak) AS streak_end
            FROM streaks),
ins AS (SELECT *, lead(updated_at) OVER (PARTITION BY emp_id, streak ORDER BY epoch) AS next_from
        FROM flagged WHERE prev_max IS NULL OR updated_at > prev_max)
SELECT i.emp_id, {", ".join("i." + c for c in EMPLOYEE_COLUMNS)}, i.updated_at, i.updated_at AS valid_from,
       coalesce(i.next_from, nx.run_ts) AS valid_to, op.seq AS opened_seq, coalesce(ne.seq, nx.seq) AS closed_seq
FROM (SELECT *, lead(epoch) OVER (PARTITION BY emp_id, streak ORDER BY epoch) AS next_epoch FROM ins) i
LEFT JOIN epochs nx ON nx.epoch = i.streak_end + 1 AND i.next_from IS NULL
LEFT JOIN epochs op ON op.epoch = i.epoch
LEFT JOIN epochs ne ON ne.epoch = i.next_epoch
"""


STAGED_ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "emp_id",
    "country_region", "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "cost_percent", "updated_at", "source_file",
]
DEDUPE_KEYS = ["order_id", "order_date", "ship_date", "ship_mode", "sales", "quantity", "cost_percent"]
# Survivor order among a de-duplication key's lines.
DEDUPE_ORDER = "updated_at ASC NULLS LAST, " + ", ".join(
    f"{c} ASC NULLS FIRST" for c in STAGED_ORDER_COLUMNS if c not in DEDUPE_KEYS and c != "updated_at"
)
FACT_SELECT = f"""
  {sql_key(('order_id', 's'), ('order_date', 'date'), ('updated_at', 'timestamp'))} AS fct_primary_key,
  {sql_key(('customer_id', 's'), ('customer_name', 's'))} AS cust_surr_id,
  order_id, ship_mode, {sql_date_key('order_date')} AS order_date_id, {sql_date_key('ship_date')} AS ship_date_id,
  {sql_key(('country_region', 's'), ('state', 's'), ('city', 's'), ('postal_code', 'integer'), ('region', 's'))}
    AS location_surr_id,
  {sql_key(('product_id', 's'), ('category', 's'), ('sub_category', 's'), ('product_name', 's'))} AS prod_surr_id,
  customer_id, emp_id, sales, quantity, cost_percent, updated_at"""
FACT_NAMES = ("fct_primary_key, cust_surr_id, order_id, ship_mode, order_date_id, ship_date_id, location_surr_id, "
              "prod_surr_id, customer_id, emp_id, sales, quantity, cost_percent, updated_at")
# Tie-break among one order's fact rows after updated_at and the fact key.
FACT_REST_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in [
    "cust_surr_id", "ship_mode", "order_date_id", "ship_date_id", "location_surr_id", "prod_surr_id",
    "customer_id", "emp_id", "sales", "quantity", "cost_percent"])


def incremental_fact_sql(by_order: bool, raw_location: bool = False) -> str:
    """The fact after the whole schedule, in DuckDB SQL, in closed form.

    From the last rebuild ``l`` (moved forward while nothing is loaded), each
    later run ``r`` keeps its candidates at or after the running maximum of
    the candidates' largest ``updated_at`` over runs ``l..r-1`` (no run keeps
    anything when the rebuild's maximum is NULL); each key then keeps the rows
    of the last batch (the rebuild or a run) that held it.
    """
    key = "order_id" if by_order else "fct_primary_key"
    staged = STAGED_ORDERS_SELECT
    order = DEDUPE_ORDER
    extra = ""
    if raw_location:
        staged = staged_orders_select("order_rows").replace(
            "updated_at, source_file\n", "updated_at, source_file, order_rows.postal_code AS postal_code_text\n")
        order = DEDUPE_ORDER + ", postal_code_text ASC NULLS FIRST"
        extra = ", " + sql_key(("country_region", "s"), ("state", "s"), ("city", "s"), ("postal_code_text", "s"),
                               ("region", "s")) + " AS raw_location_surr_id"
    per_order = (
        f"""SELECT * EXCLUDE (o_rn) FROM (
              SELECT *, row_number() OVER (PARTITION BY r, order_id
                ORDER BY updated_at DESC NULLS LAST, fct_primary_key ASC, {FACT_REST_ORDER}) AS o_rn
              FROM facts_all WHERE order_id IS NOT NULL) WHERE o_rn = 1"""
        if by_order else "SELECT * FROM facts_all"
    )
    return f"""
WITH {RUN_FILES_CTE},
staged AS ({staged}),
lines AS (SELECT s.*, f.load_seq FROM staged s JOIN files f ON f.path = s.source_file WHERE f.load_seq IS NOT NULL),
bounds AS (SELECT greatest((SELECT max(seq) FROM runs WHERE mode = 'full_refresh' OR seq = 1),
                           (SELECT min(load_seq) FROM lines)) AS l,
                  (SELECT max(seq) FROM runs) AS n),
steps AS (SELECT seq AS r FROM runs, bounds WHERE seq >= l AND seq <= n),
cand AS (SELECT * EXCLUDE (rn) FROM (
           SELECT st.r, x.*, row_number() OVER (
             PARTITION BY st.r, {", ".join("x." + c for c in DEDUPE_KEYS)} ORDER BY {order}) AS rn
           FROM steps st JOIN lines x ON x.load_seq <= st.r) WHERE rn = 1),
facts_all AS (SELECT r, {FACT_SELECT}{extra} FROM cand),
facts AS ({per_order}),
maxima AS (SELECT r, max(updated_at) AS mx FROM facts GROUP BY r),
marks AS (SELECT st.r,
                 CASE WHEN (SELECT mx FROM maxima, bounds WHERE maxima.r = bounds.l) IS NULL THEN NULL
                      ELSE (SELECT max(mx) FROM maxima, bounds WHERE maxima.r >= bounds.l AND maxima.r < st.r) END
                   AS mark
          FROM steps st),
batches AS (SELECT f.* FROM facts f, bounds WHERE f.r = bounds.l
            UNION ALL
            SELECT f.* FROM facts f JOIN marks k ON k.r = f.r, bounds
            WHERE f.r > bounds.l AND f.updated_at >= k.mark),
latest AS (SELECT *, max(r) OVER (PARTITION BY {key}) AS last_r FROM batches)
SELECT {FACT_NAMES}{", raw_location_surr_id" if raw_location else ""} FROM latest WHERE r = last_r
"""


INCREMENTAL_FACT_SQL = incremental_fact_sql(by_order=False)

LOADED_FULL_REFRESH_SQL = f"""
WITH {RUN_FILES_CTE},
staged AS ({STAGED_ORDERS_SELECT}),
lines AS (SELECT s.* FROM staged s JOIN files f ON f.path = s.source_file
          WHERE f.load_seq IS NOT NULL AND f.load_seq <= (SELECT max(seq) FROM runs)),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(DEDUPE_KEYS)} ORDER BY {DEDUPE_ORDER}) AS rn
                        FROM lines) WHERE rn = 1)
SELECT {FACT_SELECT} FROM kept
"""
TRUE_UPSERT_FACT_SQL = incremental_fact_sql(by_order=True)


def sql_integer_or_null(col: str) -> str:
    """Text read as an integer key: whole numbers, optionally with an all-zero fraction."""
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+([.]0+)?') "
            f"THEN TRY_CAST(TRY_CAST(trim({col}) AS DECIMAL(38,18)) AS BIGINT) END)")


def sql_rounded_mean(total: str, count: str, scale: int, as_double: bool = False) -> str:
    """round(total / count, scale) half away from zero, in integers (``total`` has at most ``scale`` places)."""
    units = f"CAST(({total}) * {10 ** scale} AS HUGEINT)"
    whole = (f"(CASE WHEN {units} >= 0 THEN (2 * {units} + {count}) // (2 * {count}) "
             f"ELSE -((-2 * {units} + {count}) // (2 * {count})) END)")
    value = f"({whole} / {10.0 ** scale})" if as_double else f"(CAST({whole} AS DECIMAL(38,0)) * {10.0 ** -scale:.{scale}f})"
    return f"(CASE WHEN {count} > 0 THEN {value} END)"


def dim_date_sql(start: str, end: str, fixed: list[tuple[int, int]], week_rules, refreshed_at: str) -> str:
    """The calendar dimension over [start, end) in DuckDB SQL; ``refreshed_at`` is a query for the build time."""
    holiday = " OR ".join(
        [f"(month(d) = {m} AND day(d) = {dd})" for m, dd in fixed]
        + [f"(month(d) = {m} AND weekofyear(d) = {w} AND dayofweek(d) IN ({', '.join(map(str, days))}))"
           for m, w, days in week_rules]
    )
    return f"""
SELECT {sql_date_key('d')} AS date_id, d AS date_day, CAST(year(d) AS INTEGER) AS yr,
       CAST(quarter(d) AS INTEGER) AS quarter_of_yr, CAST(month(d) AS INTEGER) AS mth,
       CAST(weekofyear(d) AS INTEGER) AS wk_of_yr, CAST(dayofweek(d) AS INTEGER) AS day_of_wk,
       lower(dayname(d)) AS day_name, CAST(dayofweek(d) IN (0, 6) AS INTEGER) AS weekend_flag,
       CAST({holiday} AS INTEGER) AS holiday_flag, CAST(({refreshed_at}) AS TIMESTAMP) AS refreshed_at
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY))
"""
