"""Join helpers that keep plans shuffle-light.

* Lookups (districts, property types, materials, criteria) have a fixed
  size, so they are broadcast, and a name filter on one of them becomes a
  literal ``IN`` list on the fact table that Parquet can use to skip row
  groups.
* Anything else is broadcast only after a bounded count proves it small;
  beyond the bound the caller's join stays a shuffle join, where adaptive
  execution still splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.operators.lineage import materialize

# Rows up to which a derived table may be broadcast after its size is checked.
BROADCAST_MAX_ROWS = 200_000


def lookup_ids(lookup: DataFrame, name: str | None) -> list[int] | None:
    """Ids of the lookup rows whose name equals ``name`` exactly; None means no filter.

    Lookups are fixed-size tables, so the ids fit in a literal predicate.
    """
    if name is None:
        return None
    return [r["id"] for r in lookup.filter(F.col("name") == name).select("id").collect()]


def id_filter(column: str, ids: list[int] | None) -> Column:
    """``column IN ids``; always TRUE when ids is None."""
    if ids is None:
        return F.lit(True)
    return F.col(column).isin(ids)


def named(lookup: DataFrame, alias: str) -> DataFrame:
    """A broadcast (id, <alias>) view of a fixed-size lookup, for joining names."""
    return F.broadcast(lookup.select(F.col("id").alias(f"{alias}_id"), F.col("name").alias(alias)))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    At most max_rows + 1 rows are computed into a checkpoint and counted.  If
    they are no more than max_rows, the checkpoint holds all of ``df``: it is
    broadcast, and the plan behind it is not computed again.  A larger table
    is returned as it was, and the join that uses it stays a shuffle join.
    """
    head = materialize(df.limit(max_rows + 1))
    if head.count() <= max_rows:
        return F.broadcast(head)
    return df


def broadcast_within(t, table: str, df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df``, a filter or projection of ``table``, when either has few rows.

    The whole table's bounded count is cached per stored file and proves the size
    of any part; only for a larger table is ``df`` itself counted.
    """
    small = t.is_small(table, max_rows) or df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, by: str, parts: int = 32) -> DataFrame:
    """Left join of ``rows`` with ``per_key`` (one row a key) that deals every key over ``parts`` tasks.

    ``by`` is a column that differs between the rows of a key.  Each row of
    ``per_key`` is copied ``parts`` times, so a key that holds a large share of
    ``rows`` never gathers in one task.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts).cast("long")))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))
    return dealt.join(per_key.withColumn("_part", F.explode(numbers)), [key, "_part"], "left").drop("_part")
