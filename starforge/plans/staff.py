"""What changed for each employee from one staff extract to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.parse import WHITE_SPACE
from starforge.operators.dedupe import keep_first
from starforge.plans.models import STAGE_EMPLOYEES_SQL
from starforge.plans.sql_text import EMPLOYEE_COLUMNS
from starforge.plans.warehouse import warehouse

WATCHED = ["level", "state", "job_title", "status"]

# Reference SQL (DuckDB) over the raw tables registered under their names.
_VALUES = " UNION ALL ".join(
    f"SELECT emp_id, '{c}' AS column_name, {c} AS value, source_file, modification_time FROM one WHERE {c} IS NOT NULL" for c in WATCHED)
_BARE = "lower(trim({0}, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '))"
STAFF_CHANGES_SQL = f"""
WITH one AS (SELECT * FROM (
  SELECT s.*, f.modification_time, row_number() OVER (PARTITION BY emp_id, source_file ORDER BY updated_at DESC NULLS LAST,
    {", ".join(f"{c} ASC NULLS FIRST" for c in EMPLOYEE_COLUMNS)}) AS rn
  FROM ({STAGE_EMPLOYEES_SQL}) s JOIN staged_files f ON f.path = s.source_file WHERE emp_id IS NOT NULL) WHERE rn = 1),
v AS ({_VALUES}),
o AS (SELECT *, lag(value) OVER (PARTITION BY emp_id, column_name ORDER BY modification_time, source_file) AS old_value FROM v)
SELECT emp_id, column_name, old_value, value AS new_value, source_file, modification_time AS changed_at
FROM o WHERE {_BARE.format('old_value')} <> {_BARE.format('value')}
"""


def _bare(value: Column) -> Column:
    return F.lower(F.btrim(value, F.lit(WHITE_SPACE)))


def staff_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per employee, attribute and extract whose value differs from the last one known.

    Attributes become rows of their own. A missing value or a missing employee says
    nothing, so each value meets the last one before it that was present.
    """
    wh = warehouse(spark, folder)
    files = wh.raw("staged_files").select(F.col("path").alias("source_file"), F.col("modification_time").alias("changed_at"))
    rows = wh.staged_employees().where(F.col("emp_id").isNotNull()).join(files, "source_file")
    order = [F.col("updated_at").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in EMPLOYEE_COLUMNS]
    one = keep_first(rows, ["emp_id", "source_file"], order)
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("new_value")) for c in WATCHED])).alias("v")
    known = one.select("emp_id", "source_file", "changed_at", values).select("emp_id", "v.*", "source_file", "changed_at").where(
        F.col("new_value").isNotNull())
    earlier = F.lag("new_value").over(Window.partitionBy("emp_id", "column_name").orderBy("changed_at", "source_file"))
    return known.withColumn("old_value", earlier).where(_bare(F.col("old_value")) != _bare(F.col("new_value"))).select(
        "emp_id", "column_name", "old_value", "new_value", "source_file", "changed_at")
