"""Publish the agency tables so that every declared constraint holds among the published rows.

Tables are judged parents first.  A row that is held back takes the rows that
refer to it with it, so each table is checked against what was published, not
against what was delivered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.operators.joins import broadcast_if_small
from estate_analytics.operators.lineage import materialize
from estate_analytics.operators.quality import FOREIGN_KEYS, KEYED_TABLES, LENGTH_LIMITS, ROOM_TYPES, value_rules
from estate_analytics.sources.sinks import write_table
from estate_analytics.sources.tables import Tables

PUBLISHED_TABLES = (*KEYED_TABLES, "rooms")
# Tables of a fixed size, whose ids fit in a literal list.
LOOKUPS = ("districts", "property_types", "materials", "criteria")


def _distinct_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows with ``_rows``, their number per id.

    Ids that come up again are found from the ids alone; only their rows are
    compared whole, so a task never holds all columns of its share of a table.
    """
    again = broadcast_if_small(rows.groupBy(F.col("id").alias("_id")).count().filter("count > 1").select("_id"))
    same = F.col("id").eqNullSafe(F.col("_id"))
    once = rows.join(again, same, "left_anti").withColumn("_rows", F.lit(1).cast("long"))
    repeated = rows.join(again, same, "left_semi").dropDuplicates()
    return once.unionByName(repeated.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("id"))))


def judged_rows(t: Tables, table: str) -> DataFrame:
    """The rows of ``table`` with the first ``reason`` to hold each back, NULL for sound ones.

    Identical rows of a table with an id count once.  The tables that it refers
    to have to be published ones.  The few referenced ids that are missing there
    are found first, so a parent with very many rows is one row in that join.
    """
    rows, columns = t.table(table), t.table(table).columns
    reasons = F.when(F.lit(False), F.lit(""))
    if table in KEYED_TABLES:
        rows = _distinct_rows(rows)
        reasons = reasons.when(F.col("_rows") > 1, F.lit("duplicate_key"))
    for _, broken in value_rules(table):
        reasons = reasons.when(broken, F.lit("value"))
    for child, column, parent in FOREIGN_KEYS:
        if child == table and parent in LOOKUPS:
            reasons = reasons.when(~F.col(column).isin([r["id"] for r in t.table(parent).select("id").collect()]), F.lit("reference"))
        elif child == table:
            there = t.table(parent).select(F.col("id").alias(column))
            asked = t.table(table).filter(F.col(column).isNotNull()).select(column).distinct()
            missing = broadcast_if_small(asked.join(there, column, "left_anti")).withColumn(f"_no_{column}", F.lit(True))
            rows = rows.join(missing, column, "left")
            reasons = reasons.when(F.col(f"_no_{column}"), F.lit("reference"))
    return rows.withColumn("reason", reasons).select(*columns, "reason")


def _publish(t: Tables, keep: Callable[[str, DataFrame], tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Judge one table after another; ``keep`` gets its judged rows and returns the sound ones and those held back."""
    counts = None
    for table in PUBLISHED_TABLES:
        sound, held = keep(table, materialize(judged_rows(t, table)))
        t = t.with_tables(**{table: sound})
        key = F.col("object_id" if table == "rooms" else "id").cast("string")
        found = held.groupBy(F.lit(table).alias("table_name"), key.alias("row_key"), "reason").agg(F.count(F.lit(1)).alias("n_rows"))
        counts = found if counts is None else counts.unionByName(found)
    return counts


def _parted(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    return judged.filter("reason IS NULL").drop("reason"), judged.filter("reason IS NOT NULL")


def publish_clean_database(t: Tables) -> DataFrame:
    """(table_name, row_key, reason, n_rows) of the rows that can't be published; row_key is the id as text, for rooms the object_id."""
    return _publish(t, lambda table, judged: _parted(judged))


def publish_clean_database_to(t: Tables, published_dir: str, quarantine_dir: str) -> DataFrame:
    """Write every table's sound rows and, apart from them, the full rows held back with their reason; returns the counts of these."""

    def keep(table: str, judged: DataFrame) -> tuple[DataFrame, DataFrame]:
        for rows, folder in zip(_parted(judged), (published_dir, quarantine_dir)):
            write_table(rows, f"{folder}/{table}.parquet")
        return tuple(t.spark.read.parquet(f"{folder}/{table}.parquet") for folder in (published_dir, quarantine_dir))

    return _publish(t, keep)


_TEXT_KEY = {"rooms": "object_id"}


def _publish_sql() -> str:
    """One view after another judges each table against the sound rows of its parents."""
    steps = []
    for table in PUBLISHED_TABLES:
        copies = "1" if table == "rooms" else "count(*) OVER (PARTITION BY id)"
        value = [f"length({c}) > {n}" for tb, c, n in LENGTH_LIMITS if tb == table]
        if table == "rooms":
            value += [f"room_type_id NOT BETWEEN {ROOM_TYPES[0]} AND {ROOM_TYPES[1]}", "square <= 0"]
        refs = [f"{c} NOT IN (SELECT id FROM judged_{parent} WHERE reason IS NULL)" for child, c, parent in FOREIGN_KEYS if child == table]
        steps.append(
            f"judged_{table} AS MATERIALIZED (SELECT *, CASE WHEN copies > 1 THEN 'duplicate_key' WHEN {' OR '.join(value) or 'FALSE'} THEN 'value' "
            f"WHEN {' OR '.join(refs) or 'FALSE'} THEN 'reference' END AS reason "
            f"FROM (SELECT *, {copies} AS copies FROM (SELECT {'' if table == 'rooms' else 'DISTINCT'} * FROM {table})))"
        )
    out = [
        f"SELECT '{tb}' AS table_name, CAST({_TEXT_KEY.get(tb, 'id')} AS VARCHAR) AS row_key, reason, count(*) AS n_rows "
        f"FROM judged_{tb} WHERE reason IS NOT NULL GROUP BY ALL" for tb in PUBLISHED_TABLES
    ]
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL\n".join(out)


PUBLISH_CLEAN_DATABASE_SQL = _publish_sql()
