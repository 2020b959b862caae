"""Write token sequences in a random training order that can be read sequentially.

A keyed Feistel network permutes the numbers 0 to N - 1, walking on while a
value falls outside them, so every sequence gets its own slot without a sort of
random numbers or a table of the order.  Slots are cut into shards; each shard
is one file of records of equal length, so record k starts at k * stride and a
reader can resume anywhere.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.texts import ids_and_texts, mix, read_documents, slices
from estate_analytics.llm.tokens import encoder, read_tokenizer
from estate_analytics.llm.storage import stored
from estate_analytics.operators.lineage import ensure_checkpoint_dir

END_ID = 1
ROUNDS = 6


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each index under a keyed permutation of 0 to ``size`` - 1."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key * ROUNDS))
    out = index.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        x = out[walking]
        left, right = x >> half, x & low
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & low)
        out[walking] = (left << half) | right
        walking = out >= size
    return out.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], definition: str, length: int) -> Iterator[pa.RecordBatch]:
    """Cut a task's documents, joined end to end, into sequences; the last one is filled up with end ids."""
    part, ordinal, rest = TaskContext.get().partitionId(), 0, b""
    end = np.array([END_ID], "<u2").tobytes()

    def rows(data: bytes, size: int) -> pa.RecordBatch:
        """Sequences of ``data``, whose first ``size`` bytes are tokens of documents."""
        cut = [data[i : i + 2 * length] for i in range(0, len(data), 2 * length)]
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * len(cut), pa.int32()), pa.array(range(ordinal, ordinal + len(cut)), pa.int64()), pa.array(cut, pa.binary()), pa.array([zlib.crc32(c) for c in cut], pa.int64()),
             pa.array([min(length, size // 2 - k * length) for k in range(len(cut))], pa.int32())],
            names=["part", "ordinal", "ids", "ids_crc32", "n_tokens"],
        )

    for batch in slices(batches):
        docs = encoder(definition).encode(batch.column("text"))
        ids = [np.frombuffer(d, "<u4") for d in docs]
        if max((int(d.max()) for d in ids if len(d)), default=0) > 0xFFFF:
            raise ValueError("the tokenizer has ids above 65,535, which 16 bits can't hold")
        rest += b"".join(d.astype("<u2").tobytes() + end for d in ids)
        whole = len(rest) // (2 * length) * 2 * length
        if whole:
            yield rows(rest[:whole], whole)
            ordinal += whole // (2 * length)
            rest = rest[whole:]
    if rest:
        yield rows(rest + end * (length - len(rest) // 2), len(rest))


def write_training_order(docs: DataFrame, tokenizer: str, folder: str, length: int = 2048, per_shard: int = 16_384, key: int = 42) -> DataFrame:
    """Tokenise ``docs`` and write all sequences to a new ``folder`` in a keyed random order.

    ``tokenizer`` is the JSON of a tokenizer with at most 65,536 ids.  Shard s is
    the one file in ``folder/shard=s``; a record is ``length`` little-endian
    16-bit ids and a line feed, ``2 * length + 1`` bytes.  Spark's file committer
    publishes whole shards only, so lost tasks leave no partial ones.

    Returns one row per sequence: slot, shard, byte_offset in the shard's file,
    n_tokens (without what fills up a task's last sequence) and ids_crc32 of its ids.  A null or empty text is one end id; an
    empty table writes no shard.
    """
    staged = stored(ids_and_texts(docs).mapInArrow(partial(_sequences, definition=tokenizer, length=length), "part int, ordinal long, ids binary, ids_crc32 long, n_tokens int"))
    counts = sorted(staged.groupBy("part").count().collect())  # one row per task
    firsts = np.cumsum([0, *(n for _, n in counts)])
    total = int(firsts[-1])
    spark = docs.sparkSession
    offsets = spark.createDataFrame([(p, int(f)) for (p, _), f in zip(counts, firsts)], "part int, first long")

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    placed = staged.join(F.broadcast(offsets), "part").withColumn("slot", slot(F.col("first") + F.col("ordinal")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
    shards = max(1, -(-total // per_shard))
    (
        placed.select("shard", "slot", F.col("ids").cast("string").alias("value"))
        .repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot").drop("slot")
        .write.partitionBy("shard").option("compression", "none").text(folder)
    )
    return placed.select("slot", "shard", (F.col("slot") % per_shard * (2 * length + 1)).alias("byte_offset"), "n_tokens", "ids_crc32")


def documents_in_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """``write_training_order`` of the whole ``documents`` table into a new folder beside the checkpoints."""
    target = f"{ensure_checkpoint_dir(spark)}/training-order-{uuid.uuid4().hex}"
    return write_training_order(read_documents(spark, folder), read_tokenizer(), target)
