"""Landing CSV drops: writing staged files out and loading them by position.

``write_landing_files`` materialises the text of staged files (one row per
physical line) as real files under a landing folder, streaming the lines through
the pyarrow filesystem layer (local paths, HDFS or object stores). ``read_lines``
reads such files in splits, so a file of any size is shared out among tasks, and
``parse_csv_lines`` loads the lines by column position with an explicit schema: no inference, the header line skipped, a leading byte-order
mark and trailing carriage returns ignored, empty lines ignored. A record never
spans lines. A line that does not give exactly the expected number of fields,
or has an unclosed quote, yields no row and goes to the quarantine.

Field splitting is done with built-in regular expressions on executors: a
comma separates fields unless it sits inside double quotes, and a quoted field
may hold commas and doubled quotes.
"""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starforge import session
from starforge.session import arrow_filesystem

STAGE_SCHEME = "stage://"

# One CSV field: a quoted field with doubled quotes inside, or unquoted text without quotes or commas.
# Possessive, so that a field of any length takes neither stack nor a second look.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def physical_path(landing_root: str, stage_path: str) -> str:
    """Where a stage path lives under the landing folder."""
    return landing_root.rstrip("/") + "/" + stage_path[len(STAGE_SCHEME):]


def write_landing_files(lines: DataFrame, files: DataFrame, landing_root: str) -> DataFrame:
    """Write each staged file's lines, joined by newlines in line order, as one file.

    ``lines`` has file_id, line_number, line; ``files`` has file_id, path.
    Returns one row per written file: path, physical_path, lines. Lines are
    streamed in order, so a task holds one batch of them. A file appears under
    its name once it is complete.
    """
    root = landing_root.rstrip("/")
    with_path = lines.join(files.select("file_id", "path"), "file_id").select("path", "line_number", "line")

    def write_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((p, t) for b in batches for p, t in zip(b.column("path").to_pylist(), b.column("line").to_pylist()))
        for stage_path, group in itertools.groupby(rows, key=lambda row: row[0]):
            target, count = physical_path(root, stage_path), 0
            filesystem, inner = arrow_filesystem(target)
            filesystem.create_dir(posixpath.dirname(inner), recursive=True)
            unfinished = f"{inner}.{uuid.uuid4().hex[:8]}.part"
            with filesystem.open_output_stream(unfinished) as out:
                for count, (_, line) in enumerate(group, 1):
                    out.write((("\n" if count > 1 else "") + (line or "")).encode("utf-8"))
            filesystem.move(unfinished, inner)
            yield pa.RecordBatch.from_pydict({"path": [stage_path], "physical_path": [target], "lines": [count]})

    ordered = with_path.repartition("path").sortWithinPartitions("path", "line_number")
    return ordered.mapInArrow(write_all, "path string, physical_path string, lines long")


def split_lines(reader: DataFrameReader | DataStreamReader, paths: Sequence[str] | str) -> DataFrame:
    """Lines of text files, read in splits: file_path, block (where the split starts), line."""
    return reader.format("text").option("lineSep", "\n").load(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``split_lines`` with line_number, counted from 1 in each file.

    Lines get their place within the split as they are read; the number of lines
    in the splits before it, one row per split, gives the rest.
    """
    placed = session.materialize(lines.withColumn("at", F.monotonically_increasing_id()), "lines")
    splits = placed.groupBy("file_path", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("file_path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(before, ["file_path", "block"]).select("file_path", (F.col("at") + F.col("shift")).alias("line_number"), "line")


def read_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Physical lines of text files: file_path, line_number (1-based), line."""
    return number_lines(split_lines(spark.read, paths))


def _clean(line: Column, line_number: Column) -> Column:
    """Line text without a trailing carriage return, and without a leading
    byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_number == 1, F.regexp_replace(no_cr, "^\\uFEFF", "")).otherwise(no_cr)


def _unquote(field: Column) -> Column:
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    text = F.when(F.startswith(field, F.lit('"')), inner).otherwise(field)
    return F.when(text == "", F.lit(None)).otherwise(text)


def parse_csv_lines(lines: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split numbered lines into rows of ``len(columns)`` text fields.

    ``lines`` has source_file, line_number, line. Returns ``(rows, quarantine)``:
    rows carry the fields named ``columns`` plus source_file and line_number;
    the quarantine holds source_file, line_number and line of malformed lines.
    """
    n = len(columns)
    record = f"^{_FIELD}(,{_FIELD}){{{n - 1}}}\\z"
    cleaned = lines.withColumn("line", _clean(F.col("line"), F.col("line_number"))).where(
        (F.col("line_number") > 1) & (F.col("line") != "")
    )
    good = cleaned.where(F.col("line").rlike(record))
    bad = cleaned.where(~F.col("line").rlike(record)).select("source_file", "line_number", "line")
    # With a comma before each field, no match is empty and the next one starts where it ends.
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(f",({_FIELD})"), 1)
    rows = good.select(
        *[_unquote(fields[i]).alias(c) for i, c in enumerate(columns)], "source_file", "line_number"
    )
    return rows, bad


def stage_path_of(file_path: Column, landing_root: str) -> Column:
    """The stage path of a physical file under the landing folder."""
    root = landing_root.rstrip("/")
    rel = F.regexp_replace(file_path, r"^.*?" + _escape(_strip_scheme(root)) + "/", "")
    return F.concat(F.lit(STAGE_SCHEME), rel)


def _strip_scheme(path: str) -> str:
    return path.split("://", 1)[1] if "://" in path else path


def _escape(text: str) -> str:
    import re

    return re.escape(text)
