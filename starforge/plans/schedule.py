"""The build schedule and which staged files each run loads.

Runs are the rows of the build schedule in time order. A staged file is loaded
by the first run at or after its arrival (``modification_time``) and stays
loaded for every later run. The schedule is a small control table, one row per
run, so it is read to the driver to drive run-by-run
loops; the file-to-run assignment itself runs on executors as an array lookup.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources import tables


@dataclass(frozen=True)
class Run:
    seq: int
    run_id: int
    run_ts: dt.datetime
    mode: str

    @property
    def rebuilds(self) -> bool:
        return self.mode == "full_refresh"


def ts_literal(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def read_schedule(runs_df: DataFrame) -> list[Run]:
    rows = runs_df.select("run_id", "run_ts", "mode").orderBy("run_ts", "run_id").collect()
    return [Run(i + 1, r.run_id, r.run_ts, r.mode) for i, r in enumerate(rows)]


def schedule(spark: SparkSession, folder: str) -> list[Run]:
    return read_schedule(tables.build_runs(spark, folder))


def runs_frame(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """The schedule as a small DataFrame: seq, run_id, run_ts, mode."""
    rows = [(r.seq, r.run_id, r.run_ts.isoformat(sep=" "), r.mode) for r in runs]
    df = spark.createDataFrame(rows, "seq int, run_id long, run_ts string, mode string")
    return df.withColumn("run_ts", F.col("run_ts").cast("timestamp_ntz"))


def first_run_at_or_after(ts: Column, runs: list[Run]) -> Column:
    """struct(seq, ts) of the first run at or after ``ts``; NULL if none."""
    arr = F.array(*[F.struct(F.lit(r.seq).alias("seq"), ts_literal(r.run_ts).alias("ts")) for r in runs])
    return F.try_element_at(F.filter(arr, lambda x: x["ts"] >= ts), F.lit(1))


def file_loads(files: DataFrame, runs: list[Run]) -> DataFrame:
    """Staged files that some run loads: path, feed, modification_time, load_seq, load_ts."""
    first = first_run_at_or_after(F.col("modification_time"), runs)
    return (
        files.select("path", "feed", "modification_time", first.alias("__run"))
        .where(F.col("__run").isNotNull())
        .select("path", "feed", "modification_time",
                F.col("__run.seq").alias("load_seq"), F.col("__run.ts").alias("load_ts"))
    )


def with_load_run(rows: DataFrame, loads: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Tag rows with the run that loaded their file; rows of never-loaded files drop.

    The file listing has one row per file, so it is the small side of this
    join; adaptive execution broadcasts it when it is under the size threshold.
    """
    small = loads.select(F.col("path").alias(file_col), "load_seq", "load_ts")
    return rows.join(small, file_col, "inner").select(*rows.columns, "load_seq", "load_ts")
