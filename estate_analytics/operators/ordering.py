"""Global row numbers without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  Here
rows are range-partitioned on the ordering, numbered inside each partition,
and shifted by the number of rows in all earlier partitions.  Only the
per-partition counts (one row per partition) are broadcast.

The range-partitioned rows are checkpointed (to the session's checkpoint
directory) before they are read twice: range bounds come from a sample, and
two independent evaluations could draw different bounds.  The checkpoint
also cuts the lineage, so a lost executor does not re-run the upstream plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.operators.lineage import materialize


def global_row_number(
    df: DataFrame,
    order_by: list[Column],
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based row number following ``order_by``, which must be a total order.

    The ordering must end in a unique key so that ties cannot be numbered
    differently by the two reads of the shuffled data.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    ranged = materialize(ranged)
    tagged = ranged.select(
        *cols,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + local + 1).alias(name)
    )


def running_sum_before(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    name: str = "sum_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Per row, the sum of ``value`` over earlier rows (by ``order``) of the same ``key``.

    NULL when the row has no earlier row with a non-NULL value.  Rows are
    range-partitioned on (key, order), so a key with a huge number of rows
    spans several partitions instead of one task; each partition sums its own
    run of rows, and the totals of the same key in earlier partitions (one row
    per partition and key, a small table) are added on top.  ``order`` must
    be unique within a key.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    ranged = materialize(
        df.repartitionByRange(n, F.col(key), F.col(order)).sortWithinPartitions(key, order)
    ).select(*cols, F.spark_partition_id().alias("_part"))
    within = Window.partitionBy("_part", key).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_local", F.sum(value).over(within))
    totals = ranged.groupBy("_part", key).agg(
        F.sum(value).alias("_total"), F.count(value).alias("_n")
    )
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", key, F.sum("_total").over(earlier).alias("_offset"),
        F.sum("_n").over(earlier).alias("_offset_n"),
    )
    joined = local.join(offsets, ["_part", key], "left")
    has_earlier = F.coalesce(F.col("_offset_n"), F.lit(0)) > 0
    total = F.when(
        F.col("_local").isNull() & ~has_earlier, F.lit(None)
    ).otherwise(F.coalesce("_local", F.lit(0)) + F.when(has_earlier, F.col("_offset")).otherwise(0))
    return joined.select(*cols, total.cast(df.schema[value].dataType).alias(name))


def extreme_before(
    df: DataFrame, key: str, order: list[str], value: str, name: str, largest: bool = True,
) -> DataFrame:
    """Per row, the largest (or smallest) ``value`` of earlier rows of the same ``key``; NULL if there is none.

    ``value`` may be a struct, compared field by field, so a time followed by what
    held from then on gives the state before each row: an as-of join in one sorted
    pass.  Rows are range-partitioned on (key, order), so a key with a huge number
    of rows spans several tasks.  A partition needs the result of earlier ones only
    for the key it starts with, so at most one row a partition is broadcast.
    ``order`` (ascending) must be a total order within a key.
    """
    fold, best = (F.max, F.array_max) if largest else (F.min, F.array_min)
    cols = df.columns
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, key, *order)).select(*cols, F.spark_partition_id().alias("_part"))
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part", key).agg(fold(value).alias("_total"))
    carried = totals.select("_part", key, fold("_total").over(earlier(key).orderBy("_part")).alias("_carried"))
    local = ranged.withColumn("_local", fold(value).over(earlier("_part", key).orderBy(*order)))
    both = local.join(F.broadcast(carried.filter("_carried IS NOT NULL")), ["_part", key], "left")
    return both.select(*cols, best(F.array("_local", "_carried")).alias(name))
