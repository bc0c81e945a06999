"""Listing a stage folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Files under ``folder`` (recursively): path, length, modification_time.

    Reads file metadata only: the binary content column is never selected, so
    no file body is read.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
        .load(folder)
    )
    return files.select(
        "path", "length", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time")
    )
