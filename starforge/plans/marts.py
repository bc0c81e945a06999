"""Published marts: stable names over numbered versions.

Each mart is a folder of numbered versions below the shared work folder; the
newest version that was written completely is current, so a failed write leaves
the mart as it was. ``read_mart`` finds a mart by name from any session.
Published marts are also registered in the session's catalog: tables under their
own names, reports as views over their newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge import session
from starforge.operators.contracts import enforce_contract
from starforge.plans import warehouse as star

VIEWS = ("order_detail", "finance_orders")
CONTRACTS = {
    "fact_orders": star.FACT_CONTRACT,
    "dim_customers_history": star.CUSTOMERS_CONTRACT,
    "dim_employees_history": star.EMPLOYEES_CONTRACT,
    "dim_products_history": star.PRODUCTS_CONTRACT,
    "dim_location": star.LOCATION_CONTRACT,
}


def _mart_root(spark: SparkSession, folder: str, mart: str) -> str:
    return f"{session.work_root(spark)}/marts/{session.short_hash(folder.rstrip('/'))}/{mart}"


def read_mart(spark: SparkSession, folder: str, mart: str) -> DataFrame | None:
    """The published mart built from ``folder``, or None if there is none yet."""
    current = session.newest_version(spark, _mart_root(spark, folder, mart))
    return None if current is None else spark.read.parquet(current)


def publish(df: DataFrame, folder: str, mart: str, database: str | None = None) -> int:
    """Write ``df`` as the next version of a mart and register it; returns its row count.

    ``database`` is the catalog schema to register it in, created if missing; by default the current one.
    """
    spark = df.sparkSession
    if mart in CONTRACTS:
        df = enforce_contract(df, CONTRACTS[mart], mart)
    path = session.write_version(df, _mart_root(spark, folder, mart))
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{mart}`" if database else f"`{mart}`"
    if mart in VIEWS:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    else:
        there = spark.catalog.tableExists(name)
        if there and spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"the catalog has a table {mart} with data of its own; rename it to publish the mart")
        if there and spark.table(name).dtypes == df.dtypes:  # readers find one version or the next
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table: its files stay
            spark.catalog.createTable(name, path, "parquet")
    return spark.read.parquet(path).count()
