"""Exact Jaccard self-join of documents on their word shingles, and its groups.

All shingles are put in one order, rare ones first.  Two linked sets differ in
so few shingles that they must have one in common among the first of each, so
documents meet only there (a prefix filter).  A passage that many documents
share comes late in their order and brings none of them together.  Any order is
right; how frequent a shingle is, a table of counters by its hash tells well enough.

Candidates are first grouped without their texts: every set of a key is compared
with the key's smallest one by a parity sketch, which never misses a link, and
then sets of a key that are still apart with each other, in salted blocks.  Only
as many pairs are kept as connect a group.  Then each group's texts are brought
together once, and their whole shingle sets are compared wherever that can still
join two parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.llm.components import connected_components, small_enough
from estate_analytics.llm.texts import ids_and_texts, mix, read_documents, shingle_sets, slices
from estate_analytics.llm.storage import stored

BLOCK = 2_000
BLOCK_SHINGLES = 500_000
LEAST_SKETCH = 4  # 64-bit words
SLOT_BITS = 20
CHUNK = 4_096  # slots


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task's documents fall on each slot, in chunks of slots."""
    slots = np.zeros(1 << SLOT_BITS, np.int32)
    for batch in slices(batches):
        for s in shingle_sets(batch.column("text")):
            slots[(s >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] += 1
    if slots.any():
        chunks = [c.tobytes() for c in slots.reshape(-1, CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int32()), pa.array(chunks, pa.binary())], names=["chunk", "counts"])


def _rate(chunk: pa.Table) -> pa.Table:
    """For each slot of a chunk 0, or if it clearly holds a frequent shingle, the magnitude of its count."""
    counts = sum(np.frombuffer(c.as_buffer(), np.int32).astype(np.int64) for c in chunk.column("counts"))
    usual = np.median(counts)
    over = np.maximum(counts - usual, 1)
    rates = np.where(over > 8 + 5 * np.sqrt(usual), 1 + np.log2(over), 0).astype(np.uint8)
    return pa.table({"chunk": chunk.column("chunk")[:1], "rates": pa.array([rates.tobytes()], pa.binary())})


def _frequencies(texts: DataFrame) -> np.ndarray:
    """The rate of every slot: one byte each, 1 MB for a corpus of any size."""
    rates = np.zeros(1 << SLOT_BITS, np.uint8).reshape(-1, CHUNK)
    for chunk, found in texts.mapInArrow(_count, "chunk int, counts binary").groupBy("chunk").applyInArrow(_rate, "chunk int, rates binary").collect():
        rates[chunk] = np.frombuffer(found, np.uint8)
    return rates.ravel()


def _set_hash(s: np.ndarray) -> np.uint64:
    return mix(mix(s).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s)))[0]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, set size, set hash, and a sketch: the parity of the elements that fall on each of as many bits as elements, or more."""
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        sketches = []
        for s in sets:
            bits = 64 * max(LEAST_SKETCH, 1 << max(0, (len(s) - 1) // 64).bit_length())
            odd = np.bincount((mix(s) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
            sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
        ends = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
        whole = np.array([_set_hash(s) for s in sets], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sketches)))],
            names=["doc_id", "n_shingles", "set_hash", "sketch"],
        )


def _index(batches: Iterator[pa.RecordBatch], rates: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """(key, set_hash) for the first shingles of every set, rare ones first; of equal sets within a task only one is indexed."""
    seen: set[int] = set()
    for batch in slices(batches):
        keys, hashes, counts = [], [], []
        for doc_id, s in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"))):
            whole = int(_set_hash(s))
            if doc_id is None or not len(s) or whole in seen:
                continue
            seen.add(whole)
            order = rates[(s >> np.uint64(64 - SLOT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56) | mix(s) >> np.uint64(8)
            # A linked set lacks at most this many of them, so one more has to be common.
            keys.append(np.sort(order)[: len(s) * (100 - percent) // 100 + 1])
            hashes.append(whole)
            counts.append(len(keys[-1]))
        if keys:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(hashes, np.uint64), counts).view(np.int64))], names=["key", "set_hash"]
            )


def _near(percent: int) -> Column:
    """Whether the sizes and sketches of ``x`` and ``y`` allow a link.  A sketch twice as long as the other is folded."""
    words = "least(size(x.sketch), size(y.sketch))"
    fold = "if(size({0}) = {1}, {0}, zip_with(slice({0}, 1, {1}), slice({0}, {1} + 1, {1}), (a, b) -> a ^ b))"
    differ = f"aggregate(zip_with({fold.format('x.sketch', words)}, {fold.format('y.sketch', words)}, (a, b) -> bit_count(a ^ b)), 0, (n, k) -> n + k)"
    return F.expr(
        f"100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)"
        f" AND {100 + percent} * {differ} <= {100 - percent} * (x.n_shingles + y.n_shingles)"
    )


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by cell, cut anew so that none ends within a cell."""
    rest = None
    for batch in batches:
        rest = pa.concat_batches([rest, batch]) if rest else batch
        cell = rest.column("cell").to_numpy()
        last = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
        if last:
            yield rest.slice(0, last)
            rest = rest.slice(last)
    if rest:
        yield rest


def _near_in_cells(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of one cell, from different parts, whose sizes and sketches allow a link.

    Rows come by cell and size.  Each is compared with the next one, the one
    after that and so on, all rows at once, until sizes differ too much.
    """
    for batch in _whole_cells(batches):
        cell, side, leader, part, size = (batch.column(c).to_numpy() for c in ("cell", "side", "leader", "part", "n_shingles"))
        sketch = batch.column("sketch")
        bits, starts = sketch.flatten().to_numpy().view(np.uint64), np.cumsum([0, *sketch.value_lengths().to_pylist()])
        words = np.diff(starts)
        pairs = [np.empty((0, 2), np.int64)]
        for w in np.unique(words):
            # Sizes close enough for a link have equal sketch lengths or one twice the other, which is folded.
            rows = np.flatnonzero((words == w) | (words == 2 * w))
            at = starts[rows][:, None] + np.arange(w)
            folded = bits[at]
            twice = words[rows] > w
            folded[twice] ^= bits[at[twice] + w]
            x, step = np.flatnonzero(~twice), 0
            while len(x):
                step += 1
                x = x[x + step < len(rows)]
                i, j = rows[x], rows[x + step]
                near = (cell[i] == cell[j]) & (100 * size[i] >= percent * size[j])
                x, i, j = x[near], i[near], j[near]
                apart = np.flatnonzero((part[i] != part[j]) & ((side[i] == 0) | (side[i] != side[j])))
                differ = np.bitwise_count(folded[x[apart]] ^ folded[x[apart] + step]).sum(1, dtype=np.int64)
                i, j = i[apart], j[apart]
                close = (100 + percent) * differ <= (100 - percent) * (size[i] + size[j])
                if close.any():
                    pairs.append(np.sort(np.stack([leader[i[close]], leader[j[close]]], 1), 1))
        a, b = np.unique(np.concatenate(pairs), axis=0).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _spanning(pairs: np.ndarray) -> np.ndarray:
    """As few of the pairs as connect the same nodes."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    ends, label, chosen = ends.reshape(-1, 2), np.arange(len(nodes)), []
    left = np.arange(len(pairs))
    while len(left):
        roots = np.sort(label[ends[left]], 1)
        apart = roots[:, 0] != roots[:, 1]
        left, roots = left[apart], roots[apart]
        # Each root joins one smaller root, so no cycle can arise.
        high, one = np.unique(roots[:, 1], return_index=True)
        chosen.append(left[one])
        label[high] = roots[one, 0]
        while (label != label[label]).any():
            label = label[label]
    return pairs[np.concatenate(chosen)] if chosen else pairs


def _joined_in_cells(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of the pairs that sketches allow, as few as connect the same sets."""
    for near in _near_in_cells(batches, percent):
        pairs = _spanning(np.stack([near.column("a").to_numpy(), near.column("b").to_numpy()], 1))
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _linked(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets, which come by size: as few as connect all linked ones."""
    size = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(size)))
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    mine, label, links = np.zeros(len(codes), bool), np.arange(len(sets)), []
    for i, last in enumerate(np.searchsorted(percent * size, 100 * size, "right")):
        j = np.arange(i + 1, last)
        j = j[(label[j] != label[i]) & ((side[i] == 0) | (side[j] != side[i]))]
        if not len(j):
            continue
        mine[codes[starts[i] : starts[i + 1]]] = True
        firsts = np.cumsum(size[j]) - size[j]
        at = np.repeat(starts[j] - firsts, size[j]) + np.arange(size[j].sum())
        both = np.add.reduceat(mine[codes[at]], firsts, dtype=np.int64)
        mine[codes[starts[i] : starts[i + 1]]] = False
        for k in j[100 * both >= percent * (size[i] + size[j] - both)].tolist():
            if label[k] != label[i]:
                links.append((i, k))
                label[label == label[k]] = label[i]
    return links


def _links_in_cells(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between the documents of each cell, by their whole shingle sets."""
    for batch in _whole_cells(batches):
        sets = [s for some in slices(iter([batch])) for s in shingle_sets(some.column("text"))]
        cell, side, ids = (batch.column(c).to_numpy() for c in ("cell", "side", "doc_id"))
        size = np.array([len(s) for s in sets], np.int64)
        rows = np.lexsort((size, cell))
        rows = rows[size[rows] > 0]
        links = [np.empty((0, 2), np.int64)]
        for some in np.split(rows, np.flatnonzero(np.diff(cell[rows])) + 1):
            if len(some) > 1:
                found = _linked([sets[r] for r in some], side[some], percent)
                links.append(ids[some[np.array(found, np.int64).reshape(-1, 2)]])
        a, b = np.concatenate(links).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _cells(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """``rows`` with ``cell`` and ``side``: a cell holds one block of a key, or two that are only compared with each other."""
    rows = rows.withColumn("blocks", F.ceil(blocks).cast("int")).withColumn("mine", F.pmod(F.hash("leader"), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64(key, F.least("mine", "other"), F.greatest("mine", "other"))
    return rows.withColumn("cell", cell).withColumn("side", F.signum(F.col("mine") - F.col("other")).cast("int")).drop("blocks", "mine", "other")


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    per input row: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach, itself included).  A null or blank text has no shingles and is
    linked with nothing; a row without doc_id is kept with a null component.
    Repeated rows stay repeated.  An empty table gives an empty result.
    """
    texts = ids_and_texts(docs)
    info = stored(texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_hash long, sketch array<long>"))
    full = info.where("n_shingles > 0 AND doc_id IS NOT NULL")
    leaders = stored(full.groupBy("set_hash").agg(F.min("doc_id").alias("leader")))

    index = texts.mapInArrow(partial(_index, rates=_frequencies(texts), percent=percent), "key long, set_hash long")
    of_key = Window.partitionBy("key")
    shared = index.withColumn("first", F.min("set_hash").over(of_key)).withColumn("last", F.max("set_hash").over(of_key)).where("first <> last")
    shared = stored(shared.select("key", "set_hash", "first"))
    met = stored(shared.select("set_hash").distinct())
    traits = full.join(small_enough(met), "set_hash").join(leaders, "set_hash").where("doc_id = leader").dropDuplicates(["set_hash"])
    traits = stored(traits.select("set_hash", "leader", "n_shingles", "sketch"))

    near = stored(
        shared.where("set_hash <> first").select("first", "set_hash").distinct().alias("p")
        .join(traits.alias("x"), F.expr("p.first = x.set_hash"))
        .join(traits.alias("y"), F.expr("p.set_hash = y.set_hash"))
        .where(_near(percent))
        .select(F.col("x.leader").alias("a"), F.col("y.leader").alias("b"))
    )
    groups = connected_components(near).withColumnRenamed("node", "leader")

    # Keys whose sets are not all connected yet: compare across the parts.
    parts = traits.select("set_hash", "leader").join(groups, "leader", "left").select("set_hash", "leader", F.coalesce("component", "leader").alias("part"))
    open_keys = shared.select("key", "set_hash").join(parts, "set_hash")
    open_keys = open_keys.withColumn("lo", F.min("part").over(of_key)).withColumn("hi", F.max("part").over(of_key)).where("lo <> hi")
    open_keys = open_keys.select("key", "set_hash", "leader", "part").distinct()
    cells = _cells(open_keys.withColumn("n", F.count("*").over(of_key)), "key", F.col("n") / BLOCK).select("cell", "side", "part", "set_hash")
    cells = cells.join(traits, "set_hash").drop("set_hash").repartition("cell").sortWithinPartitions("cell", "n_shingles")
    more = stored(cells.mapInArrow(partial(_joined_in_cells, percent=percent), "a long, b long"))
    if not more.isEmpty():
        groups = connected_components(near.unionByName(more)).withColumnRenamed("node", "leader")

    # Whole sets decide within each group; a text travels once unless its group takes several blocks.
    of_group = Window.partitionBy("component")
    sizes = traits.groupBy("leader").agg(F.max("n_shingles").alias("n_shingles")).join(groups, "leader")
    blocks = F.greatest(F.count("*").over(of_group) / BLOCK, F.sum("n_shingles").over(of_group) / BLOCK_SHINGLES)
    members = stored(_cells(sizes.withColumn("n", blocks), "component", F.col("n")).select(F.col("leader").alias("doc_id"), "cell", "side"))
    cells = texts.join(small_enough(members), "doc_id").repartition("cell").sortWithinPartitions("cell")
    found = connected_components(stored(cells.mapInArrow(partial(_links_in_cells, percent=percent), "a long, b long")))

    ids = full.select("doc_id", "set_hash").join(leaders, "set_hash").join(found.withColumnRenamed("node", "leader"), "leader", "left")
    ids = ids.select("doc_id", F.coalesce("component", "leader").alias("component_id")).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return info.select("doc_id", "n_shingles").join(ids, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """``near_duplicate_groups`` over the whole ``documents`` table of a folder."""
    return near_duplicate_groups(read_documents(spark, folder))
