"""Staging: typed views over the raw feeds, and the order fact rows.

Staging keeps every raw row and changes only types and names: text columns pass
through untouched, numbers and dates go through the lenient parsers, so a bad
value becomes NULL (and shows up in the quarantine report) instead of failing
the whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.keys import date_key, surrogate_key, surrogate_key_of
from starforge.functions.parse import parse_date, parse_decimal, parse_integer
from starforge.operators.dedupe import keep_first_of_few_copies
from starforge.sources.tables import RAW_ORDER_COLUMNS

STAGED_ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "emp_id", "country_region", "city", "state", "postal_code",
    "region", "product_id", "category", "sub_category", "product_name", "sales",
    "quantity", "cost_percent", "updated_at", "source_file",
]

# Raw order columns that staging parses, with the parser of each.
ORDER_PARSERS = {
    "row_id": parse_integer,
    "order_date": parse_date,
    "ship_date": parse_date,
    "postal_code": parse_integer,
    "sales": lambda c: parse_decimal(c, 20, 2),
    "quantity": parse_integer,
    "cost_percent": lambda c: parse_decimal(c, 3, 2),
}

# De-duplication key of order lines before they become fact rows.
ORDER_DEDUPE_KEYS = ["order_id", "order_date", "ship_date", "ship_mode", "sales", "quantity", "cost_percent"]

FACT_COLUMNS = [
    "fct_primary_key", "cust_surr_id", "order_id", "ship_mode", "order_date_id",
    "ship_date_id", "location_surr_id", "prod_surr_id", "customer_id", "emp_id",
    "sales", "quantity", "cost_percent", "updated_at",
]

LOCATION_COLUMNS = ["country_region", "state", "city", "postal_code", "region"]
PRODUCT_COLUMNS = ["product_id", "category", "sub_category", "product_name"]


def stage_orders(raw: DataFrame) -> DataFrame:
    """Typed order lines, one per raw row; ``sales_agent_id`` becomes ``emp_id``.

    A raw ``__postal`` column, when present, is kept at the end as
    ``postal_code_text`` (the postal code as delivered).
    """
    cols = []
    for name in RAW_ORDER_COLUMNS + ["source_file"]:
        out = "emp_id" if name == "sales_agent_id" else name
        parser = ORDER_PARSERS.get(name)
        cols.append((parser(F.col(name)) if parser else F.col(name)).alias(out))
    extra = [F.col("__postal").alias("postal_code_text")] if "__postal" in raw.columns else []
    tail = ["postal_code_text"] if extra else []
    return raw.select(*cols, *extra).select(*STAGED_ORDER_COLUMNS, *tail)


def stage_employees(raw: DataFrame) -> DataFrame:
    """Typed staff rows; ``name``/``surname`` become ``first_name``/``last_name``."""
    return raw.select(
        parse_integer(F.col("emp_id")).alias("emp_id"),
        F.col("name").alias("first_name"),
        F.col("surname").alias("last_name"),
        "level",
        "state",
        parse_integer(F.col("age")).alias("age"),
        parse_date(F.col("hire_date")).alias("hire_date"),
        "job_title",
        "status",
        "updated_at",
        "source_file",
    )


def stage_location(raw: DataFrame) -> DataFrame:
    """Distinct raw shipping locations; postal code stays text."""
    return raw.select(*LOCATION_COLUMNS).distinct()


def stage_products(raw: DataFrame) -> DataFrame:
    """Distinct product tuples per delivery time."""
    return raw.select(*PRODUCT_COLUMNS, "updated_at").distinct()


def dedupe_order(columns: list[str], skip: tuple[str, ...] = ()) -> list:
    """Survivor order among lines of one de-duplication key: earliest
    ``updated_at`` (NULL last), then the remaining columns ascending, NULLs first."""
    rest = [c for c in columns if c not in ORDER_DEDUPE_KEYS and c != "updated_at" and c not in skip]
    return [F.col("updated_at").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]


def dedupe_orders(staged: DataFrame) -> DataFrame:
    """One staged line per de-duplication key (NULLs equal), the first under ``dedupe_order``."""
    return keep_first_of_few_copies(staged, ORDER_DEDUPE_KEYS, dedupe_order(staged.columns))


def fact_rows(staged: DataFrame, keep_raw_location: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 14 order fact columns of staged lines.

    Every key is a hash of the line's own columns, so building the fact needs
    no dimension lookup. The location key hashes the staged integer postal code;
    with ``keep_raw_location`` a 15th column ``raw_location_surr_id`` hashes the
    postal code as delivered, the way the location dimension does. Columns
    named in ``extra`` pass through at the end.
    """
    extra_cols = []
    if keep_raw_location:
        text = [F.col("postal_code_text" if c == "postal_code" else c) for c in LOCATION_COLUMNS]
        extra_cols = [surrogate_key_of([(c, T.StringType()) for c in text]).alias("raw_location_surr_id")]
    return staged.select(
        surrogate_key(staged, "order_id", "order_date", "updated_at").alias("fct_primary_key"),
        surrogate_key(staged, "customer_id", "customer_name").alias("cust_surr_id"),
        "order_id",
        "ship_mode",
        date_key(F.col("order_date")).alias("order_date_id"),
        date_key(F.col("ship_date")).alias("ship_date_id"),
        surrogate_key(staged, *LOCATION_COLUMNS).alias("location_surr_id"),
        surrogate_key(staged, *PRODUCT_COLUMNS).alias("prod_surr_id"),
        "customer_id",
        "emp_id",
        "sales",
        "quantity",
        "cost_percent",
        "updated_at",
        *extra_cols,
        *extra,
    )


def location_dimension(locations: DataFrame) -> DataFrame:
    """Hash key over the five raw location strings, then the five columns."""
    return locations.select(surrogate_key(locations, *LOCATION_COLUMNS).alias("location_surr_id"), *LOCATION_COLUMNS)


def raw_location_key(raw: DataFrame) -> DataFrame:
    """Raw order rows with the location key over the raw postal code text."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    return raw.withColumn("raw_location_surr_id", surrogate_key_of([(F.col(c), types[c]) for c in LOCATION_COLUMNS]))
