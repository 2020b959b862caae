"""Quality scores by a vote of the nearest labelled documents in a latent space.

A document is described by its counts of byte pairs, hashed to 1,024 features
and damped, and by how much its word pairs repeat; all are weighted by rarity
and projected on the strongest directions of the labelled sample.  The labelled vectors travel to every task; a block of
documents is compared with all of them in one matrix product.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.texts import buffers, ids_and_texts, mix, read_documents, slices, word_hashes

FEATURES, DIMENSIONS = 1024, 48
REPEATS_WEIGHT = 15.0
SAMPLE, NEIGHBOURS = 4_000, 15
FOLDS, HELD_OUT = 3, 1
_HASH = (mix(np.arange(1, 65537, dtype=np.uint64)) % np.uint64(FEATURES)).astype(np.int32)


def _features(texts: pa.Array) -> np.ndarray:
    """Damped shares of each text's hashed byte pairs, then its repetition as an angle; an empty text is all zeros."""
    data, offsets = buffers(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    pairs = _HASH[data[:-1].astype(np.int32) << 8 | data[1:]] if len(data) > 1 else np.empty(0, np.int32)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        if b - a > 1:
            out[i] = np.bincount(pairs[a : b - 1], minlength=FEATURES)
    share = out / np.maximum(1, out.sum(1, keepdims=True))
    words, firsts = word_hashes(texts)
    following = words[:-1] * np.uint64(3) + words[1:]
    repeats = [1 - len(np.unique(following[a : b - 1])) / (b - a - 1) if b - a > 1 else 0.0 for a, b in zip(firsts[:-1], firsts[1:])]
    angle = np.array(repeats)[:, None] * np.pi / 2
    turned = REPEATS_WEIGHT * np.hstack((np.cos(angle), np.sin(angle))) * out.any(1, keepdims=True)
    return np.hstack((np.log1p(1000 * share), turned)).astype(np.float32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [r.tobytes() for r in _features(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], names=["doc_id", "features"])


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(1e-9, np.linalg.norm(x, axis=1, keepdims=True))


def _vote(batches: Iterator[pa.RecordBatch], project: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
    prior = float(labels.mean()) if len(labels) else 0.5
    near = min(NEIGHBOURS, len(labels))
    for batch in slices(batches):
        features = _features(batch.column("text"))
        score = np.full(len(features), prior)
        if near:
            likeness = _unit(features @ project) @ vectors.T
            top = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
            weight = np.maximum(0, np.take_along_axis(likeness, top, 1)).astype(float) ** 4
            some = (features.any(1)) & (weight.sum(1) > 0)
            score[some] = ((weight * labels[top]).sum(1)[some] / weight.sum(1)[some]).clip(0, 1)
        ids = batch.column("doc_id").to_pylist()
        held = [i is not None and zlib.crc32(str(i).encode()) % FOLDS == HELD_OUT for i in ids]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(held), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Score every text by the quality labels (0 or 1) of its most similar labelled texts.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality; other columns
    are ignored, and only texts enter a score.  At most ``sample`` labelled
    documents, drawn by a hash of their ids, are used; those whose crc32 of the
    doc_id's text leaves 1 when divided by 3 are held out and never used.  A
    document labelled twice counts as its higher label.  Returns per row doc_id,
    held_out, score (0 to 1) and predicted.  A null or empty text, or a table
    without labels, gets the mean label (0.5 without any).  Repeated rows stay.
    """
    texts = ids_and_texts(docs)
    usable = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS != HELD_OUT
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
        .where(usable & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    known = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    quality = {r["doc_id"]: r["quality"] for r in chosen.collect()}
    rows = sorted(known.select("doc_id", "text").mapInArrow(_describe, "doc_id long, features binary").collect())  # ``sample`` rows at most
    if rows:
        seen = np.stack([np.frombuffer(r["features"], np.float32) for r in rows])
        rarity = np.log((1 + len(seen)) / (1 + (seen > 0).sum(0))).astype(np.float32) + 1
        weighted = seen * rarity
        _, directions = np.linalg.eigh(weighted.T @ weighted)
        project = rarity[:, None] * directions[:, ::-1][:, :DIMENSIONS]
        vectors = _unit(seen @ project)
    else:
        project, vectors = np.zeros((FEATURES + 2, 1), np.float32), np.zeros((0, 1), np.float32)
    votes = np.array([quality[r["doc_id"]] for r in rows], float)
    return texts.mapInArrow(partial(_vote, project=project, vectors=vectors, labels=votes), "doc_id long, held_out boolean, score double, predicted int")


def documents_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``score_quality`` over the whole ``documents`` table, taught by the ``labels`` table."""
    return score_quality(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
