"""Writers for the tables the jobs produce.

Parquet files are immutable and nothing here deletes or overwrites data.
Creating a table writes a new folder; appending adds files beside the
existing ones; replacing or emptying a table writes its next version
(``<root>/v=<n>``) and readers take the latest.

Jobs that may be re-run after a stop (snapshot merges, stream micro-batches)
write each try into a fresh ``attempt=<id>`` folder under the version or
batch they produce.  A version or batch is done once one of its attempts
carries a success marker; a re-run reuses the finished attempt, or writes a
new one beside an unfinished try, and readers pick one finished attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the entries directly under ``path`` that start with ``prefix`` (sorted)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return sorted(n for n in names if n.startswith(prefix))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Create a Parquet table at a new ``path`` (default), or append to it (``mode="append"``).

    Replacing data is done with ``replace_table``, which writes a new version.
    """
    if mode not in ("errorifexists", "error", "append", "ignore"):
        raise ValueError(f"mode {mode!r}: tables are never overwritten; use replace_table")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it if it does not exist."""
    write_table(df, path, mode="append")


def append_batch(df: DataFrame, root: str) -> DataFrame:
    """Append rows to the table kept under ``root`` and return exactly these, as stored."""
    return df.sparkSession.read.schema(df.schema).parquet(write_attempt(df, root))


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """All rows that finished appends have put into the table under ``root``."""
    done = [f"{root}/{name}" for name in child_names(spark, root, "attempt=") if path_exists(spark, f"{root}/{name}/{SUCCESS}")]
    return spark.read.parquet(*done)


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write ``df`` into a new ``folder/attempt=<id>`` and return that path."""
    # A letter first, so the attempt id is always inferred as text.
    target = f"{folder.rstrip('/')}/attempt=t{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return target


def finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first finished attempt under ``folder`` (one with a success marker), if any."""
    for name in child_names(spark, folder, "attempt="):
        candidate = f"{folder.rstrip('/')}/{name}"
        if path_exists(spark, f"{candidate}/{SUCCESS}"):
            return candidate
    return None


def write_once(df: DataFrame, folder: str) -> str:
    """The finished attempt under ``folder``, writing a new one when there is none."""
    done = finished_attempt(df.sparkSession, folder)
    return done if done is not None else write_attempt(df, folder)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` that have a finished attempt, in ascending order."""
    out = []
    for name in child_names(spark, root, "v="):
        if name[2:].lstrip("-").isdigit() and finished_attempt(spark, f"{root}/{name}"):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """Path of the finished attempt of the highest version under ``root``."""
    found = versions(spark, root)
    return finished_attempt(spark, f"{root}/v={found[-1]}") if found else None


def replace_table(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table kept under ``root``; return its path."""
    found = versions(df.sparkSession, root)
    return write_attempt(df, f"{root.rstrip('/')}/v={(found[-1] + 1) if found else 1}")


def empty_table(df: DataFrame, root: str) -> str:
    """Write an empty next version of the table under ``root``, keeping its schema."""
    return replace_table(df.limit(0), root)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest finished version of a table kept under ``root``."""
    path = latest_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no finished version under {root}")
    return spark.read.parquet(path)


def read_batches(spark: SparkSession, root: str, key: str = "batch_id") -> DataFrame | None:
    """One finished attempt per ``root/<key>=N`` folder, read together with column ``key``."""
    paths = []
    for name in child_names(spark, root, f"{key}="):
        done = finished_attempt(spark, f"{root}/{name}")
        if done is not None:
            paths.append(done)
    if not paths:
        return None
    return spark.read.option("basePath", root).parquet(*paths).drop("attempt")
