"""The bundle of agency tables that every operator reads.

``Tables.read(spark, path)`` opens ``<path>/<name>.parquet`` lazily, one table
at a time, with its declared schema.  Before a table is used, the schema held
in its Parquet footers is compared with the declaration, and a mismatch fails
the job instead of being cast silently.  ``Tables.of(spark, name=df, ...)``
wraps DataFrames that are already at hand (small test inputs, snapshots that
a previous job produced, a stream's micro-batch).
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from estate_analytics.sources.schemas import AGENCY_TABLES, schema_of


class SchemaMismatch(ValueError):
    """A stored table does not have its declared column types."""


def _strip_nullability(dtype: DataType) -> str:
    return dtype.simpleString()


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` has exactly the declared columns and types."""
    want = [(f.name, _strip_nullability(f.dataType)) for f in declared.fields]
    got = [(f.name, _strip_nullability(f.dataType)) for f in found.fields]
    if sorted(want) != sorted(got):
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(
            f"table {name}: stored schema differs from the declaration; "
            f"expected but absent {missing}, present but undeclared {extra}"
        )


# Stored files do not change under a given path, modification time and length,
# so a schema check or a lookup's rows are read once per process for each.
_CHECKED: set[tuple] = set()
_LOOKUP_ROWS: dict[tuple, list[tuple[int, str]]] = {}
_SMALL: dict[tuple, bool] = {}


def file_version(spark: SparkSession, location: str) -> tuple:
    """(location, modification time, total length, number of files) of a stored file or folder."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(location)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    inside = fs.getContentSummary(hpath)
    return location, fs.getFileStatus(hpath).getModificationTime(), inside.getLength(), inside.getFileCount()


# Text formats of dates and timestamps in delimited files: day-first dates
# such as 9.4.2018 and timestamps such as 2023-01-01,9:10:00.
CSV_DATE_FORMAT = "d.M.yyyy"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd,H:mm:ss"


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``<path>/<name>.csv`` (with a header) into the table's declared schema.

    Every column is read as text and converted explicitly: dates and
    timestamps with the formats above, other columns by cast.  A value that
    does not parse fails the job (ANSI casts) rather than becoming NULL.
    Struct-valued change feeds have no text form and are read from Parquet.
    """
    declared = schema_of(name)
    raw = spark.read.option("header", True).option("inferSchema", False).csv(
        os.path.join(path, f"{name}.csv")
    )
    missing = [f.name for f in declared.fields if f.name not in raw.columns]
    if missing:
        raise SchemaMismatch(f"table {name}: columns {missing} are absent from the file")
    out = []
    for f in declared.fields:
        c = F.col(f.name)
        kind = f.dataType.simpleString()
        if kind == "date":
            out.append(F.to_date(c, CSV_DATE_FORMAT).alias(f.name))
        elif kind.startswith("timestamp"):
            out.append(F.to_timestamp_ntz(c, F.lit(CSV_TIMESTAMP_FORMAT)).alias(f.name))
        else:
            out.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*out)


def read_table(
    spark: SparkSession, path: str, name: str, strict: bool = True, fmt: str = "parquet"
) -> DataFrame:
    """Read one table from ``<path>/<name>.<fmt>`` with its declared schema."""
    if fmt == "csv":
        return read_csv_table(spark, path, name)
    location = os.path.join(path, f"{name}.parquet")
    declared = schema_of(name)
    if strict:
        version = file_version(spark, location)
        if version not in _CHECKED:
            # Reads the footers of every file (in parallel); no data is scanned.
            # Files whose types conflict fail the merge, and so the job.
            stored = spark.read.option("mergeSchema", "true").parquet(location).schema
            check_schema(name, stored, declared)
            _CHECKED.add(version)
    return spark.read.schema(declared).parquet(location)


# The column that names the listing, in tables that belong to listings.
LISTING_COLUMNS = {"listings": "id", "deals": "object_id", "ratings": "object_id", "rooms": "object_id"}


def per_listing(report):
    """Give a report whose rows depend on one listing each the parameter ``object_id`` (default: all)."""

    @wraps(report)
    def run(t: Tables, *args, object_id: int | None = None, **params) -> DataFrame:
        return report(t if object_id is None else t.for_listing(object_id), *args, **params)

    return run


class Tables:
    """Lazy bundle of the agency tables, addressed by attribute: ``t.listings``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        strict: bool = True,
        fmt: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.strict = strict
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._listing: int | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, strict: bool = True, fmt: str = "parquet"
    ) -> "Tables":
        """Tables stored under ``path`` as Parquet (default) or as CSV files with a header."""
        return cls(spark, path=path, strict=strict, fmt=fmt)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, frames=frames)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A bundle in which the given tables replace (or add to) this one's."""
        merged = Tables(self.spark, self.path, self._frames, self.strict, self.fmt)
        merged._frames.update(frames)
        merged._listing = self._listing
        return merged

    def for_listing(self, object_id: int) -> "Tables":
        """The same tables with only the rows of one listing, its sales, ratings and rooms."""
        one = self.with_tables()
        one._listing = object_id
        return one

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name} is not in this bundle")
            self._frames[name] = read_table(self.spark, self.path, name, self.strict, self.fmt)
        if self._listing is not None and name in LISTING_COLUMNS:
            return self._frames[name].filter(F.col(LISTING_COLUMNS[name]) == self._listing)
        return self._frames[name]

    def lookup_rows(self, name: str) -> list[tuple[int, str]]:
        """(id, name) rows of a fixed-size lookup table."""
        key = None
        if name not in self._frames and self.path is not None:
            key = file_version(self.spark, os.path.join(self.path, f"{name}.{self.fmt}"))
            if key in _LOOKUP_ROWS:
                return _LOOKUP_ROWS[key]
        rows = [(r["id"], r["name"]) for r in self.table(name).select("id", "name").collect()]
        if key is not None:
            _LOOKUP_ROWS[key] = rows
        return rows

    def is_small(self, name: str, max_rows: int) -> bool:
        """Whether a table holds at most ``max_rows`` rows (a bounded count, cached per file)."""
        key = None
        if name not in self._frames and self.path is not None:
            key = (file_version(self.spark, os.path.join(self.path, f"{name}.{self.fmt}")), max_rows)
            if key in _SMALL:
                return _SMALL[key]
        small = self.table(name).limit(max_rows + 1).count() <= max_rows
        if key is not None:
            _SMALL[key] = small
        return small

    def ids_named(self, lookup: str, name: str | None) -> list[int] | None:
        """Ids of a lookup's rows named exactly ``name``; None (no filter) when name is None."""
        if name is None:
            return None
        return [i for i, n in self.lookup_rows(lookup) if n == name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    # Views with re-delivered copies collapsed.  Rows that are equal in their
    # key are identical copies, so a full-row distinct keeps one of each.
    def unique_deals(self) -> DataFrame:
        return self.deals.dropDuplicates()

    def unique_deals_by_id(self) -> DataFrame:
        """Distinct deals, hash-partitioned on id, for plans that next join or window on id.

        Copies of a row share its id, so deduplicating within id partitions is
        exact, and an id (a key) never holds more than its few copies.
        """
        return self.deals.repartition("id").dropDuplicates()

    def unique_badge_events(self) -> DataFrame:
        return self.badge_events.dropDuplicates()


def table_row_counts(t: Tables, names: tuple[str, ...] = AGENCY_TABLES) -> DataFrame:
    """One row per table: its name and the number of rows as stored."""
    counts = [
        t.table(name).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("n_rows")
        )
        for name in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


LOAD_TYPED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in AGENCY_TABLES
)
