"""Reading the raw feed tables of a build folder.

Each raw table is one Parquet dataset named after the table inside a folder.
The folder is always an argument; nothing here knows where data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "sales_agent_id", "country_region", "city", "state",
    "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "cost_percent", "updated_at",
]
RAW_STAFF_COLUMNS = [
    "emp_id", "name", "surname", "level", "state", "age", "hire_date",
    "job_title", "status", "updated_at",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_rows")


def staff_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staff_extracts")


def staged_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_files")


def build_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "build_runs")


def drop_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drop_lines")


def order_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_corrections")
