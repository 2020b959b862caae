"""The whole intake of sales as one stream that keeps four sinks in step.

Every micro-batch judges its changes once and writes what all four sinks get
from them as one table: rejected changes, audit rows, listing statuses and bonus
moves.  A batch counts when that table is complete, so after a stop no sink has
a change that another one lacks.  Statuses and balances are settled by seq when
they are read, so neither depends on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators.changes import audit_rows
from estate_analytics.operators.lineage import materialize
from estate_analytics.plans.rules import ACCRUE_BONUSES_SQL, DEAL_INTAKE_SQL, bonus_deltas, judged_sales, low_rated_listings, settle_bonuses
from estate_analytics.sources.sinks import read_batches, write_attempt
from estate_analytics.sources.tables import Tables
from estate_analytics.streaming.jobs import new_work_dir, read_stream

# What a batch stores; each sink fills its own columns.
SINK_ROW = (
    "sink string, id long, seq long, operation string, violation string, price_warning boolean, event_date date, "
    "event_time string, user_name string, status boolean, delta double, credit boolean"
)
CONTENTS = ["sink", "id", "operation", "violation", "price_warning", "status", "bonus"]


def sink_rows(judged: DataFrame) -> DataFrame:
    """What the sinks get from a batch of judged changes: one row per change and log, listing, or bonus move.

    Credits are summed per realtor and a listing keeps its latest change, so a busy
    agent or a listing that is sold again and again is one row a batch.
    """
    spark, accepted = judged.sparkSession, judged.filter("accepted")
    refused = judged.filter("NOT accepted").select(
        F.lit("quarantine").alias("sink"), F.col("seq").alias("id"), "seq", F.col("op").alias("operation"), "violation", "price_warning"
    )
    audit = accepted.select(F.lit("audit").alias("sink"), F.col("seq").alias("id"), "price_warning").join(
        audit_rows(accepted).withColumn("id", F.col("seq")), "id"
    )
    sold = F.col("op") == "INSERT"
    status = accepted.filter(F.col("op").isin("INSERT", "DELETE")).select(
        F.when(sold, F.col("new.object_id")).otherwise(F.col("old.object_id")).alias("id"), F.struct("seq", (~sold).alias("status")).alias("last")
    ).groupBy("id").agg(F.max("last").alias("last")).select(F.lit("status").alias("sink"), "id", "last.*")
    moves = bonus_deltas(accepted).select(F.lit("bonus").alias("sink"), F.col("realtor_id").alias("id"), "seq", "delta", "credit")
    credits = moves.filter("credit").groupBy("sink", "id", "credit").agg(F.min("seq").alias("seq"), F.sum("delta").alias("delta"))
    out = spark.createDataFrame([], SINK_ROW)
    for part in (refused, audit, status, moves.filter("NOT credit"), credits):
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def sink_contents(stored: DataFrame, listings: DataFrame) -> DataFrame:
    """The four sinks as they stand after all batches in ``stored``: (sink, id) and the columns that each one fills."""
    logs = stored.filter(F.col("sink").isin("quarantine", "audit"))
    status = stored.filter("sink = 'status'").groupBy("sink", "id").agg(F.max_by("status", "seq").alias("status")).join(
        listings.select("id"), "id", "left_semi"
    )
    moves = stored.filter("sink = 'bonus'").select("seq", F.col("operation").alias("op"), F.col("id").alias("realtor_id"), "delta", "credit")
    bonus = settle_bonuses(moves)[0].select(F.lit("bonus").alias("sink"), F.col("realtor_id").alias("id"), "bonus")
    return logs.select(*CONTENTS[:5]).unionByName(status, allowMissingColumns=True).unionByName(bonus, allowMissingColumns=True).select(*CONTENTS)


def stream_deal_intake_to(spark: SparkSession, folder: str, work: str, max_files: int | None = None) -> DataFrame:
    """Take in all sales changes that have arrived in ``folder`` since the last call with this ``work`` folder.

    Returns the contents of the sinks.  ``work`` holds the checkpoint and a table
    per batch; a batch that a stop cut short is written again, and its first try
    is ignored.
    """
    static = Tables.read(spark, folder)
    # Computed once here, not again in every batch.
    low = materialize(low_rated_listings(static.ratings))
    listings = materialize(static.listings.select("id", "status", "cost"))

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = batch.persist()
        write_attempt(sink_rows(judged), f"{work}/sinks/batch_id={batch_id}")
        judged.unpersist()

    changes = read_stream(spark, folder, "deal_changes", max_files).dropDuplicates(["seq"])
    query = judged_sales(changes, listings, low).writeStream.outputMode("append").foreachBatch(write)
    query.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    stored = read_batches(spark, f"{work}/sinks")
    return sink_contents(spark.createDataFrame([], SINK_ROW) if stored is None else stored, listings)


def stream_deal_intake(spark: SparkSession, path: str) -> DataFrame:
    """Run the intake over the tables in ``path`` with a work folder of its own."""
    return stream_deal_intake_to(spark, path, new_work_dir(spark, "stream_deal_intake"))


STREAM_DEAL_INTAKE_SQL = f"""
WITH verdicts AS ({DEAL_INTAKE_SQL}),
accepted AS (SELECT DISTINCT c.* FROM deal_changes c JOIN verdicts v ON v.seq = c.seq AND v.accepted),
moved AS (SELECT CASE WHEN op = 'INSERT' THEN new.object_id ELSE old.object_id END AS id, seq, op FROM accepted WHERE op <> 'UPDATE'),
bonuses AS ({ACCRUE_BONUSES_SQL.replace("FROM deal_changes", "FROM accepted")})
SELECT CASE WHEN accepted THEN 'audit' ELSE 'quarantine' END AS sink, seq AS id, op AS operation, violation, price_warning,
       CAST(NULL AS BOOLEAN) AS status, CAST(NULL AS DOUBLE) AS bonus FROM verdicts
UNION ALL
SELECT 'status', id, NULL, NULL, NULL, arg_max(op, seq) = 'DELETE', NULL FROM moved WHERE id IN (SELECT id FROM listings) GROUP BY id
UNION ALL
SELECT 'bonus', realtor_id, NULL, NULL, NULL, NULL, bonus FROM bonuses
"""
