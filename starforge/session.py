"""Session helpers: the shared work folder and fresh output folders.

State written between build runs (snapshots, the order fact, candidate tables)
goes under the folder the cluster names in ``spark.checkpoint.dir``. When a
session leaves that setting empty (a laptop or a test), a folder under the SQL
warehouse directory is used and registered as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "_starforge"

#: Codec of stored tables: it halves hash keys, which are hexadecimal text and which the default codec leaves as long.
CODEC = "zstd"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for state and lineage cuts, setting it if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/" + _WORK_SUBDIR
        spark.sparkContext.setCheckpointDir(root)
    return qualified(spark, root.rstrip("/"))


def _path(spark: SparkSession, path: str):
    """A path and its file system, as Spark itself resolves them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, so that every machine and library reads it alike."""
    where, files = _path(spark, path)
    return files.makeQualified(where).toString()


def exists(spark: SparkSession, path: str) -> bool:
    where, files = _path(spark, path)
    return files.exists(where)


def is_file(spark: SparkSession, path: str) -> bool:
    where, files = _path(spark, path)
    return files.getFileStatus(where).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    where, files = _path(spark, path)
    return [f.getPath().getName() for f in files.listStatus(where)] if files.exists(where) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    where, files = _path(spark, path)
    stream = files.open(where)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole under its name, which must be free."""
    where, files = _path(spark, path)
    unfinished, _ = _path(spark, f"{path}.{uuid.uuid4().hex[:8]}.part")
    stream = files.create(unfinished)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if files.exists(where) or not files.rename(unfinished, where):
        raise OSError(f"could not write {path}: the name is taken")


def lasting_dir(spark: SparkSession, label: str, folder: str) -> str:
    """Where a job keeps what it has learned of an input folder, the same in every session."""
    return f"{work_root(spark)}/{label}-{short_hash(qualified(spark, folder.rstrip('/')))}"


def short_hash(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()[:16]


def input_state(spark: SparkSession, folder: str) -> str:
    """Names the present content of a folder: it changes when a file is added, replaced or removed."""
    where, files = _path(spark, folder)
    found, listing = [], files.listFiles(where, True)
    while listing.hasNext():
        f = listing.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return short_hash(repr((folder.rstrip("/"), sorted(found))))


def newest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest completely written version below ``root``."""
    where, files = _path(spark, root)
    if not files.exists(where):
        return None
    names = [f.getPath().toString() for f in files.listStatus(where)]
    return max((n for n in names if exists(spark, f"{n}/_SUCCESS")), default=None)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version below ``root``; earlier ones stay readable."""
    last = newest_version(df.sparkSession, root)
    number = int(last.rsplit("/", 1)[1][1:9]) + 1 if last else 1
    path = f"{root}/v{number:08d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path, compression=CODEC)
    return path


def adopt_version(spark: SparkSession, path: str, root: str) -> str:
    """Make a folder that this run wrote the newest version below ``root``, without a copy."""
    last = newest_version(spark, root)
    number = int(last.rsplit("/", 1)[1][1:9]) + 1 if last else 1
    target = f"{root}/v{number:08d}-{uuid.uuid4().hex[:8]}"
    (source, files), (goal, _) = _path(spark, path), _path(spark, target)
    files.mkdirs(goal.getParent())
    if not files.rename(source, goal):
        raise OSError(f"could not move {path} to {target}")
    return target


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, never-used folder under the work root for one output."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def arrow_filesystem(path: str):
    """The pyarrow file system of a path, and the path within it."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def remove_own_dir(path: str) -> None:
    """Delete a folder this library created earlier in the same job.

    Only ever called on folders returned by ``fresh_dir`` in the same run, such
    as superseded intermediate states; never on a path from an argument, a
    setting or the data.
    """
    filesystem, inner = arrow_filesystem(path)
    filesystem.delete_dir(inner)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder and read it back.

    Cuts the lineage of iterative plans (run-by-run loads) so that a lost
    executor recomputes from the written state, not from the first run.
    """
    return spark_read_written(df, fresh_dir(df.sparkSession, label))


def spark_read_written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (which must not exist) and read it back."""
    df.write.mode("errorifexists").parquet(path, compression=CODEC)
    return df.sparkSession.read.parquet(path)
