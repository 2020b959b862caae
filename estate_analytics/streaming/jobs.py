"""Streaming forms of the change-driven jobs.

Each job reads a table as a file stream (every new Parquet file in the
folder that matches the table's name is a new arrival), keeps its state in
a checkpoint, and writes its output so that a restarted query neither loses
nor repeats anything:

* file sinks are exactly-once through their own commit log;
* ``foreachBatch`` writers put batch ``N`` into a new attempt folder under
  ``.../batch_id=N``; readers take one finished attempt per batch, so a
  re-run batch is neither lost nor counted twice, and nothing is overwritten.

Re-delivered rows are removed with a streaming ``dropDuplicates`` on the
table's key.  No watermark is set: late uploads must still count, so the
deduplication state keeps every key (it lives in the state store, not in
memory of one task).  Each job reuses the batch job's expressions, so its
final result equals the batch result over the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators.changes import AUDIT_LOG_SQL, audit_rows, status_from_changes
from estate_analytics.operators.lineage import ensure_checkpoint_dir, materialize
from estate_analytics.plans.pricing import price_history_rows
from estate_analytics.plans.rules import (
    ACCRUE_BONUSES_SQL,
    DEAL_INTAKE_SQL,
    bonus_deltas,
    low_rated_listings,
    sale_verdicts,
    settle_bonuses,
)
from estate_analytics.plans.workforce import swipe_scores
from estate_analytics.sources.schemas import schema_of
from estate_analytics.sources.sinks import (
    read_batches,
    write_attempt,
)
from estate_analytics.sources.tables import Tables


def shared_scratch(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without the setting gets a fresh temporary folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a streaming job, under the shared scratch folder."""
    return f"{shared_scratch(spark)}/{name}-{uuid.uuid4().hex}"


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``, with the declared schema.

    The table may be one file, several whose names start with its name, or a
    folder of files.  A missing table is an error.
    """
    files = f"{folder.rstrip('/')}/{table}*.parquet"
    spark.read.schema(schema_of(table)).parquet(files)  # fails if nothing has that name
    reader = spark.readStream.schema(schema_of(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(files)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_writer(root: str):
    """A foreachBatch function writing each batch into a new attempt under ``root/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, f"{root}/batch_id={batch_id}")

    return write


def _latest_per_key(spark: SparkSession, root: str, key: str, schema_df: DataFrame) -> DataFrame:
    """Per key, the row of the highest batch id among the per-batch updates under ``root``."""
    updates = read_batches(spark, root)
    if updates is None:
        return spark.createDataFrame([], schema_df.schema)
    values = [c for c in schema_df.columns if c != key]
    return (
        updates.groupBy(key)
        .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
        .select(key, *[F.col(f"v.{c}").alias(c) for c in values])
    )


# -- attendance ---------------------------------------------------------------


def stream_attendance_to(
    spark: SparkSession, folder: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Per-realtor late and overtime seconds, kept current as swipes arrive."""
    swipes = read_stream(spark, folder, "badge_events", max_files).dropDuplicates(["id"])
    totals = swipe_scores(swipes).groupBy("realtor_id").agg(
        F.sum("late").alias("late_seconds"), F.sum("over").alias("overtime_seconds")
    )
    _run(
        totals.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{work}/updates")),
        f"{work}/checkpoint",
    )
    return _latest_per_key(spark, f"{work}/updates", "realtor_id", totals)


def stream_attendance(spark: SparkSession, path: str) -> DataFrame:
    return stream_attendance_to(spark, path, new_work_dir(spark, "stream_attendance"))


# -- listing status -----------------------------------------------------------


def stream_status_to(
    spark: SparkSession, folder: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Latest on-sale status per listing, kept current as sales are inserted and deleted.

    ``max_by(status, seq)`` does not depend on arrival order, and re-delivered
    rows do not change it, so no deduplication state is needed.
    """
    latest = status_from_changes(read_stream(spark, folder, "deal_changes", max_files))
    _run(
        latest.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{work}/updates")),
        f"{work}/checkpoint",
    )
    return _latest_per_key(spark, f"{work}/updates", "object_id", latest)


def stream_status(spark: SparkSession, path: str) -> DataFrame:
    return stream_status_to(spark, path, new_work_dir(spark, "stream_status"))


# -- change logs --------------------------------------------------------------


def stream_change_logs_to(
    spark: SparkSession, folder: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Audit rows from the sales feed and price history rows from the listings feed.

    Two file sinks, each exactly-once; returns the audit sink's rows.
    """
    audit = audit_rows(read_stream(spark, folder, "deal_changes", max_files).dropDuplicates(["seq"]))
    _run(audit.writeStream.format("parquet").option("path", f"{work}/audit"), f"{work}/ck-audit")
    history = price_history_rows(
        read_stream(spark, folder, "listing_changes", max_files).dropDuplicates(["seq"])
    )
    _run(
        history.writeStream.format("parquet").option("path", f"{work}/price_history"),
        f"{work}/ck-history",
    )
    return spark.read.schema(schema_of("sales_log")).parquet(f"{work}/audit")


def stream_change_logs(spark: SparkSession, path: str) -> DataFrame:
    return stream_change_logs_to(spark, path, new_work_dir(spark, "stream_change_logs"))


# -- sale checks --------------------------------------------------------------


def stream_sale_checks_to(
    spark: SparkSession, folder: str, work: str, max_files: int | None = None
) -> DataFrame:
    """A verdict per incoming sales change against static listings and ratings.

    Verdicts go to one sink, rejected changes to a quarantine sink; both are
    written per batch id, so a restarted batch replaces its own output.
    """
    static = Tables.read(spark, folder)
    # Computed once here, not again in every batch.
    low = materialize(low_rated_listings(static.ratings))
    listings = materialize(static.listings.select("id", "status", "cost"))
    changes = read_stream(spark, folder, "deal_changes", max_files).dropDuplicates(["seq"])
    verdicts = sale_verdicts(changes, listings, low)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_attempt(batch, f"{work}/verdicts/batch_id={batch_id}")
        write_attempt(batch.filter(~F.col("accepted")), f"{work}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    _run(verdicts.writeStream.outputMode("append").foreachBatch(write), f"{work}/checkpoint")
    found = read_batches(spark, f"{work}/verdicts")
    if found is None:
        return spark.createDataFrame([], verdicts.schema)
    return found.drop("batch_id")


def stream_sale_quarantine(spark: SparkSession, work: str) -> DataFrame | None:
    """The rejected changes a stream_sale_checks run has written so far (None before any)."""
    found = read_batches(spark, f"{work}/quarantine")
    return None if found is None else found.drop("batch_id")


def stream_sale_checks(spark: SparkSession, path: str) -> DataFrame:
    return stream_sale_checks_to(spark, path, new_work_dir(spark, "stream_sale_checks"))


# -- bonuses ------------------------------------------------------------------

def stream_bonuses_to(
    spark: SparkSession, folder: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Realtor bonus balances kept current as sales changes arrive, in any file order.

    Each batch adds only its own moves: one summed credit per realtor and its
    debits.  Balances are settled when read, so a DELETE that arrives before an
    earlier credit counts as soon as that credit is there.
    """
    changes = read_stream(spark, folder, "deal_changes", max_files).dropDuplicates(["seq"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        deltas = bonus_deltas(batch)
        incomplete = deltas.filter("NOT complete").select("seq", "op", F.lit("incomplete").alias("reason"))
        write_attempt(incomplete, f"{work}/quarantine/batch_id={batch_id}")
        moves = deltas.filter("complete").drop("complete")
        credits = moves.filter("credit").groupBy("realtor_id").agg(
            F.min("seq").alias("seq"), F.lit(None).cast("string").alias("op"),
            F.sum("delta").alias("delta"), F.lit(True).alias("credit"),
        )
        write_attempt(moves.filter("NOT credit").unionByName(credits), f"{work}/moves/batch_id={batch_id}")
        batch.unpersist()

    _run(changes.writeStream.outputMode("append").foreachBatch(write), f"{work}/checkpoint")
    return _settled(spark, work)[0]


def _settled(spark: SparkSession, work: str) -> tuple[DataFrame, DataFrame]:
    """Balances and refused debits of all batches written so far."""
    moves = read_batches(spark, f"{work}/moves")
    if moves is None:
        moves = spark.createDataFrame([], "seq long, op string, realtor_id long, delta double, credit boolean")
    return settle_bonuses(moves)


def stream_bonuses(spark: SparkSession, path: str) -> DataFrame:
    return stream_bonuses_to(spark, path, new_work_dir(spark, "stream_bonuses"))


def stream_bonus_rejections(spark: SparkSession, work: str) -> DataFrame:
    """Changes rejected so far by a stream_bonuses run: incomplete ones and pending DELETEs."""
    pending = _settled(spark, work)[1].withColumn("reason", F.lit("no_bonus_row"))
    found = read_batches(spark, f"{work}/quarantine")
    if found is None:
        incomplete = spark.createDataFrame([], "seq long, op string, reason string")
    else:
        incomplete = found.drop("batch_id")
    return incomplete.unionByName(pending)


# -- statements of the final results, for checking a stream against batch ------

_SOD = "(hour(action_time) * 3600 + minute(action_time) * 60 + second(action_time))"

STREAM_ATTENDANCE_SQL = f"""
SELECT realtor_id,
  CAST(sum(CASE WHEN action_type = 1 AND {_SOD} > 32400 AND {_SOD} < 46800 THEN {_SOD} - 32400
                WHEN action_type = 1 AND {_SOD} > 50400 AND {_SOD} < 64800 THEN {_SOD} - 50400
                ELSE 0 END) AS BIGINT) AS late_seconds,
  CAST(sum(CASE WHEN action_type = 1 AND {_SOD} < 32400 THEN 32400 - {_SOD}
                WHEN action_type = 2 AND {_SOD} > 46800 AND {_SOD} < 50400 THEN {_SOD} - 46800
                WHEN action_type = 2 AND {_SOD} > 64800 THEN {_SOD} - 64800
                ELSE 0 END) AS BIGINT) AS overtime_seconds
FROM (SELECT DISTINCT * FROM badge_events) GROUP BY realtor_id
"""

STREAM_STATUS_SQL = """
WITH ev AS (
  SELECT new.object_id AS object_id, seq, FALSE AS st FROM deal_changes WHERE op = 'INSERT'
  UNION ALL
  SELECT old.object_id, seq, TRUE FROM deal_changes WHERE op = 'DELETE')
SELECT object_id, arg_max(st, seq) AS status FROM ev WHERE object_id IS NOT NULL GROUP BY 1
"""

# The other streams end equal to their batch jobs, so they share the batch statements.
STREAM_CHANGE_LOGS_SQL = AUDIT_LOG_SQL
STREAM_SALE_CHECKS_SQL = DEAL_INTAKE_SQL
STREAM_BONUSES_SQL = ACCRUE_BONUSES_SQL
