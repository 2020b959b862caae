"""Fingerprints of whole texts that keep edit distance, by a randomised embedding.

A pointer walks over the characters of a text.  At every step a shared random
bit for (step, character) decides whether it moves on, so two texts that differ
by few edits soon walk in step again, and the number of steps at which they
show different characters follows their edit distance.

A fingerprint samples 128 steps of the walk.  A slot takes the step of lowest
random rank within twice the text's length, so texts of nearly equal length
sample the same steps.  Each slot keeps one byte, a hash of the four characters
at the pointer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.components import connected_components
from estate_analytics.llm.texts import ids_and_texts, mix, read_documents
from estate_analytics.llm.storage import stored

SLOTS = 128
BANDS = 16
PERIOD = 4096
BATCH_CHARS = 6_000_000
BLOCK = 2_000
_MOVES = (mix(np.arange(1, PERIOD * 256 + 1, dtype=np.uint64)) >> np.uint64(40) & np.uint64(1)).astype(np.int32).reshape(PERIOD, 256)
_MOVES[:, 0] = 0  # the pointer stays at the end of a text


@lru_cache(maxsize=1)
def _samples() -> list[np.ndarray]:
    """For each slot the steps that have a lower random rank than all before them, up to 2^40."""
    random = np.random.default_rng(20)
    out = []
    for _ in range(SLOTS):
        steps = [0]
        while steps[-1] < 1 << 40:
            steps.append(int((steps[-1] + 1) / random.uniform(1e-9, 1)))
            if steps[-1] == steps[-2]:
                steps.pop()
        out.append(np.array(steps))
    return out


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``SLOTS`` bytes for each text; all texts walk at the same time."""
    codes = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    order = np.argsort([-len(c) for c in codes], kind="stable")
    sizes = np.array([len(codes[i]) for i in order], np.int64)
    starts = np.cumsum(sizes + 4) - sizes - 4
    chars = np.zeros(int((sizes + 4).sum()), np.uint32)
    for i, at in zip(order, starts):
        chars[at : at + len(codes[i])] = codes[i]
    kinds = np.where(chars > 0, 1 + chars % 255, 0).astype(np.uint8)
    steps = np.stack([s[np.searchsorted(s, np.maximum(1, 2 * sizes)) - 1] for s in _samples()], 1)
    places = np.empty(steps.size, np.int64)
    events = np.argsort(steps, axis=None, kind="stable")
    lanes = events // SLOTS
    due = np.concatenate(([0], np.cumsum(np.bincount(steps.ravel()))))
    last = np.maximum.accumulate(steps.max(1)[::-1])[::-1]
    active = np.searchsorted(-last, -np.arange(len(due) - 1), "right")
    at = starts.copy()
    for k, n in enumerate(active):
        if due[k + 1] > due[k]:
            now = events[due[k] : due[k + 1]]
            places[now] = at[lanes[due[k] : due[k + 1]]]
        moving = at[:n]
        moving += _MOVES[k % PERIOD][kinds[moving]]
    hashes = np.zeros(steps.size, np.uint64)
    for k in range(4):
        hashes = mix(hashes + chars[np.minimum(places + k, len(chars) - 1)].astype(np.uint64) + np.uint64(1))
    out = np.empty((len(texts), SLOTS), np.uint8)
    out[order] = (hashes >> np.uint64(20)).astype(np.uint8).reshape(-1, SLOTS)
    return out


def likeness(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Share of equal slots (0 to 1), with the share that chance gives taken out."""
    return np.maximum(0, ((x == y).mean(-1) - 1 / 256) / (1 - 1 / 256))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order, each followed by its next document; ``extra`` rows only serve as such."""
    held: list[tuple] = []
    size = 0

    def done() -> pa.RecordBatch:
        rows, edited = [], []
        for (doc_id, text, extra), (_, after, _) in zip(held[:-1], held[1:]):
            if not extra:
                half = len(text) // 2
                rows.append((doc_id, text, after))
                edited.append(text[: len(text) - half] + after[:half])
        distinct = list(dict.fromkeys(t for _, *pair in rows for t in pair))
        prints = fingerprints(distinct + edited)
        number = {t: i for i, t in enumerate(distinct)}
        own, following = (prints[[number[r[k]] for r in rows]] for k in (1, 2))
        changed = prints[len(distinct) :]
        columns = [
            pa.array([r[0] for r in rows], pa.int64()), pa.array([len(r[1]) for r in rows], pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
            pa.array([x.tobytes().hex() for x in own]), pa.array([x.tobytes().hex() for x in changed]),
            pa.array(likeness(own, changed)), pa.array(likeness(own, following)),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "extra"))):
            held.append(row)
            size += len(row[1])
            if size > BATCH_CHARS and len(held) > 1:
                if not all(r[2] for r in held[:-1]):
                    yield done()
                held, size = held[-1:], len(row[1])
    if len(held) > 1 and not all(r[2] for r in held[:-1]):
        yield done()


def _with_next(texts: DataFrame) -> DataFrame:
    """Texts in runs of rising doc_id, each run closed by the first text of the next one.

    The first ids of the runs (one a partition) are all that reaches the driver.
    """
    spark = texts.sparkSession
    runs = max(int(spark.conf.get("spark.sql.shuffle.partitions")), texts.rdd.getNumPartitions())
    ids = texts.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"))
    cuts = sorted({int(c) for c in ids.approxQuantile("id", [i / runs for i in range(1, runs)], 0.2 / runs)})

    @F.pandas_udf("int")
    def run_of(i):
        return i.map(lambda x: int(np.searchsorted(cuts, x, "right")))

    placed = texts.withColumn("id", F.coalesce("doc_id", F.lit(-(2**63)))).withColumn("run", run_of("id"))
    firsts = sorted(placed.groupBy("run").agg(F.min("id")).collect())
    before = spark.createDataFrame([(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "id long, before int")
    # Rows that share a first id all come along; only the first of them is used.
    extra = placed.join(F.broadcast(before), "id").select("doc_id", "text", "id", F.col("before").alias("run"), F.lit(True).alias("extra"))
    rows = placed.select("doc_id", "text", "id", "run", F.lit(False).alias("extra")).unionByName(extra)
    return rows.repartition(runs, "run").sortWithinPartitions("run", "extra", "id", F.xxhash64("text"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of a half-replaced edit of each, and their likeness.

    ``docs`` needs doc_id and text; other columns are ignored.  In the edited
    text the last half gives way to as many characters from the start of the
    next document by doc_id; the first one follows the last.  Returns per row
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next (0 to 1).  Null and empty texts are equal; rows without doc_id
    come first in the order, and rows with equal ids follow each other in an
    order fixed by their texts.  An empty table gives an empty result.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _with_next(ids_and_texts(docs)).mapInArrow(_compare, schema)


def _links_in_cell(rows: pa.Table, least: float) -> pa.Table:
    """Pairs that join all parts of a cell which equal slots connect, no more than it has rows.

    What one part reaches is taken out before the next comparison, so rows that
    are already connected are never compared with each other.
    """
    number, part = (rows.column(c).to_numpy() for c in ("number", "part"))
    prints = np.frombuffer(b"".join(rows.column("print").to_pylist()), np.uint8).reshape(-1, SLOTS)
    rest, pairs = np.arange(len(number)), [np.empty((0, 2), np.int64)]
    while len(rest):
        mine = part[rest] == part[rest[0]]
        reached, rest = list(rest[mine]), rest[~mine]
        while reached and len(rest):
            row = reached.pop()
            near = (prints[rest] == prints[row]).sum(1) >= least * SLOTS
            if near.any():
                pairs.append(np.stack([np.full(near.sum(), number[row]), number[rest[near]]], 1))
                joined = np.isin(part[rest], part[rest[near]])
                reached.extend(rest[joined])
                rest = rest[~joined]
    a, b = np.concatenate(pairs).T
    return pa.table({"a": a, "b": b})


def with_groups(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """``prints`` (doc_id, fingerprint and others, already stored) with the group of each row's fingerprint.

    A pair is joined if one of 16 bands of slots is equal and ``least`` of all
    slots are.  Each fingerprint is compared with the first of its band; then
    those of a band that are still apart with each other, in blocks.
    group_id is the smallest doc_id of the group; it is null without doc_id.
    Bands travel as hashes, and only pairs to compare fetch their fingerprints.
    """
    own = F.unhex("fingerprint")
    classes = stored(prints.where("doc_id IS NOT NULL").groupBy(own.alias("print")).agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))
    # Rows that repeat a doc_id can give two fingerprints one node; a number of its own keeps them apart.
    classes = classes.withColumn("number", F.xxhash64("print"))
    width = SLOTS // BANDS
    bands = classes.select("number", F.posexplode(F.array(*(F.substring("print", 1 + i * width, width) for i in range(BANDS)))).alias("band", "slots"))
    bands = bands.select("number", F.xxhash64("band", "slots").alias("key"))
    shared = stored(bands.groupBy("key").agg(F.min("number").alias("first"), F.max("number").alias("last")).where("first <> last").select("key", "first"))
    met = stored(bands.join(shared, "key"))
    pairs = stored(met.where("number <> first").select("number", "first").distinct())
    x, y = classes.select("number", F.hex("print").alias("x")), classes.select(F.col("number").alias("first"), F.hex("print").alias("y"))
    equal = F.expr(f"aggregate(sequence(0, {SLOTS - 1}), 0, (n, i) -> n + int(substr(x, 2 * i + 1, 2) = substr(y, 2 * i + 1, 2)))")
    links = pairs.join(x, "number").join(y, "first").where(equal >= least * SLOTS)
    found = connected_components(links.select(F.col("first").alias("a"), F.col("number").alias("b"))).withColumnRenamed("node", "number")

    parts = met.join(found, "number", "left").select("key", "number", F.coalesce("component", "number").alias("part"))
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    apart = parts.groupBy("key").agg(F.min("part").alias("lo"), F.max("part").alias("hi"), blocks.alias("blocks")).where("lo <> hi")
    # A cell holds one block of a band, or two.
    mine, other = F.pmod(F.hash("number"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = parts.join(apart.select("key", "blocks"), "key").withColumn("mine", mine).withColumn("other", other)
    cells = cells.select(F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("cell"), "number", "part")
    cells = cells.join(classes.select("number", "print"), "number")

    def links_of(rows: pa.Table) -> pa.Table:
        return _links_in_cell(rows, least)

    more = stored(cells.groupBy("cell").applyInArrow(links_of, "a long, b long"))
    if not more.isEmpty():
        found = connected_components(found.select(F.col("component").alias("a"), F.col("number").alias("b")).unionByName(more)).withColumnRenamed("node", "number")
    near = stored(classes.join(found, "number").select("number", "node", "component"))
    names = near.groupBy("component").agg(F.min("node").alias("group_id"))
    named = near.join(names, "component").select("number", "group_id")
    copies = classes.where("copies > 1").select("number", F.col("node").alias("group_id")).join(near, "number", "left_anti")
    return (
        prints.withColumn("number", F.when(F.col("doc_id").isNotNull(), F.xxhash64(own)))
        .join(stored(named.unionByName(copies)), "number", "left")
        .withColumn("group_id", F.coalesce("group_id", "doc_id")).drop("number")
    )


def documents_fingerprinted(spark: SparkSession, folder: str) -> DataFrame:
    """``fingerprint_documents`` over the whole ``documents`` table, with the group of similar ones (``group_id``)."""
    return with_groups(stored(fingerprint_documents(read_documents(spark, folder))))
