"""Remove passages that an earlier document already has, by a distributed merge sort of suffixes.

A passage is any string of 50 bytes.  Not every suffix has to be sorted: the
24-byte string with the smallest hash within a passage, its anchor, is the same
wherever the passage stands.  So only suffixes at anchors are sorted, each
followed by the bytes before it, and only those whose anchor occurs twice.

1. Tasks exchange anchor hashes and mark the repeated ones in a filter of fixed
   size (32 MB); a false mark only adds a suffix.
2. Each task sorts the suffixes at marked anchors into runs, front-coded: a
   string leaves out what it shares with the one before.  Runs are exchanged by
   range.  The order starts with a hash of the anchor, which makes ranges even.
3. Each range merges its runs with a loser tree that knows how long a prefix
   every string shares with the last one put out, and compares only what
   follows.  Neighbours with equal context repeat a whole stretch of text; where
   contexts of one anchor differ, their 50-byte windows are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.components import small_enough
from estate_analytics.llm.storage import stored
from estate_analytics.llm.texts import INVERSE, PRIME, buffers, ids_and_texts, mix, powers, read_documents, slices

PASSAGE, ANCHOR = 50, 24
BEFORE = PASSAGE - ANCHOR  # an anchor starts at most this many bytes into its passage
FILTER_BITS = 28
RUN = 400_000
RANGE_BYTES = 1_000_000  # Text per range of the sort order; a task holds one range at a time.
WHOLE = -1  # in place of a span: the whole text
_ORDER = 4  # bytes of the anchor's hash that lead the sort order
WIDTH = _ORDER + PASSAGE + BEFORE + 2
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _sliding(x: np.ndarray, size: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of every ``size`` neighbours."""
    done = 1
    while 2 * done <= size:
        x = best(x[:-done], x[done:])
        done *= 2
    return best(x[: len(x) - (size - done)], x[size - done :]) if size > done else x


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all passages in the bytes of many texts."""
    n = len(data) - PASSAGE + 1
    whole = np.zeros(max(0, n), bool)
    for a, b in zip(offsets[:-1], offsets[1:]):
        whole[a : max(a, b - PASSAGE + 1)] = True
    if not whole.any():
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    size = 1 << max(21, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(PRIME, size)[: len(data)], out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(INVERSE, size)[: len(data) - ANCHOR + 1])
    short = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = np.where(whole, _sliding(short, BEFORE + 1, np.minimum), 0).astype(np.uint32)
    edge = np.zeros(BEFORE, np.uint32)
    at = np.flatnonzero(_sliding(np.concatenate((edge, least, edge)), BEFORE + 1, np.maximum) == short)
    return at, hashes[at]


def _exchange(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Sorted anchor hashes by range, no hash more than twice; a row holds the 32 bits after the range's."""

    def rows(found: list[np.ndarray]) -> pa.RecordBatch:
        h = np.sort(np.concatenate(found))
        h = h[np.concatenate((np.ones(min(2, len(h)), bool), h[2:] != h[:-2]))]
        cuts = np.searchsorted(h >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        low = (h << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        parts = [low[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(range(1 << bits), pa.int32()), pa.array(parts, pa.binary())], names=["part", "hashes"])

    found, n = [], 0
    for batch in slices(batches):
        found.append(anchors(*buffers(batch.column("text")))[1])
        n += len(found[-1])
        if n > 8 * RUN:
            yield rows(found)
            found, n = [], 0
    if n:
        yield rows(found)


def _mark(key: tuple, table: pa.Table, bits: int) -> pa.Table:
    """The range's part of the filter, with a bit set for each repeated hash."""
    h = np.sort(np.concatenate([np.frombuffer(b, np.uint32) for b in table.column("hashes").to_pylist()]))
    marked = np.zeros(1 << (FILTER_BITS - bits), bool)
    marked[h[1:][h[1:] == h[:-1]] >> np.uint32(32 - FILTER_BITS + bits)] = True
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "marks": pa.array([np.packbits(marked).tobytes()], pa.binary())})


def _packed(values: np.ndarray) -> bytes:
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def _contexts(data: np.ndarray, offsets: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One sortable row of bytes per anchor: order, suffix, preceding bytes backwards, and the lengths of both."""
    doc = np.searchsorted(offsets, at, "right") - 1
    after, before = np.minimum(PASSAGE, offsets[doc + 1] - at), np.minimum(BEFORE, at - offsets[doc])
    out = np.zeros((len(at), WIDTH), np.uint8)
    out[:, :_ORDER] = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :_ORDER]
    for k in range(PASSAGE):
        out[:, _ORDER + k] = np.where(k < after, data[np.minimum(at + k, len(data) - 1)], 0)
    for k in range(BEFORE):
        out[:, _ORDER + PASSAGE + k] = np.where(k < before, data[np.maximum(at - k - 1, 0)], 0)
    out[:, -2], out[:, -1] = before, after
    return out


def _runs(batches: Iterator[pa.RecordBatch], marks: Broadcast, bits: int) -> Iterator[pa.RecordBatch]:
    """Front-coded sorted runs of the contexts at marked anchors, one row per run and range."""
    names = ["part", "shared", "tails", "copies", "docs", "places"]
    filter_ = np.frombuffer(marks.value, np.uint8)

    def rows(held: list[tuple]) -> pa.RecordBatch:
        rows_, docs, places = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(rows_.view(f"S{WIDTH}").ravel(), kind="stable")
        rows_, docs, places = rows_[order], docs[order], places[order]
        differ = rows_[1:] != rows_[:-1]
        first = np.flatnonzero(np.concatenate(([True], differ.any(1))))
        shared = np.concatenate(([0], differ.argmax(1)))[first].astype(np.uint8)
        copies = np.diff(np.append(first, len(rows_))).astype(np.uint32)
        strings = rows_[first]
        top = strings[:, :4].copy().view(">u4").ravel() >> (32 - bits)
        cuts = np.searchsorted(top, np.arange((1 << bits) + 1))
        out = []
        for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                shared[a] = 0
                tails = strings[a:b][np.arange(WIDTH) >= shared[a:b, None]]
                x, y = first[a], first[b] if b < len(first) else len(rows_)
                out.append((part, *(_packed(v) for v in (shared[a:b], tails, copies[a:b], docs[x:y], places[x:y]))))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*out))], names=names)

    held, n = [], 0
    for batch in slices(batches):
        data, offsets = buffers(batch.column("text"))
        at, hashes = anchors(data, offsets)
        slot = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        hit = (filter_[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
        at, hashes = at[hit], hashes[hit]
        if len(at):
            doc = np.searchsorted(offsets, at, "right") - 1
            held.append((_contexts(data, offsets, at, hashes), batch.column("doc_id").to_numpy(zero_copy_only=False)[doc], at - offsets[doc]))
            n += len(at)
        if n > RUN:
            yield rows(held)
            held, n = [], 0
    if n:
        yield rows(held)


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of strings; a run also says what each string shares with the one before it.

    Returns the run that each string in the merged order comes from, and the
    length of its common prefix with the string before.  ``known[r]`` is what the
    head of run r shares with the last string put out.  The longer share is the
    smaller string; only for equal ones are bytes compared, from there on.
    """
    size = 1 << max(1, (len(runs) - 1).bit_length())
    feeds = [iter(zip(*r)) for r in runs] + [iter(())] * (size - len(runs))
    done = (b"", -1)
    heads, known = map(list, zip(*(next(f, done) for f in feeds)))
    losers = [0] * size

    def play(node: int) -> int:
        if node >= size:
            return node - size
        a, b = play(2 * node), play(2 * node + 1)
        a, losers[node] = match(a, b)
        return a

    def match(a: int, b: int) -> tuple[int, int]:
        at = known[a]
        if at != known[b]:
            return (a, b) if at > known[b] else (b, a)
        if at < 0:
            return a, b
        x, y = heads[a][at:], heads[b][at:]
        if x == y:
            known[b] = at + len(x)
            return a, b
        if x > y:
            a, b = b, a
        differ = int.from_bytes(x) ^ int.from_bytes(y)
        known[b] = at + len(x) - (differ.bit_length() + 7) // 8
        return a, b

    best, order, shared = play(1), [], []
    while known[best] >= 0:
        order.append(best)
        shared.append(known[best])
        heads[best], known[best] = next(feeds[best], done)
        node = (best + size) >> 1
        while node:
            other = losers[node]
            if known[best] <= known[other]:
                best, losers[node] = match(best, other)
            node >>= 1
    return order, shared


def _decoded(shared: bytes, tails: bytes) -> list[bytes]:
    out, at, last = [], 0, b""
    for n in shared:
        last = last[:n] + tails[at : at + WIDTH - n]
        at += WIDTH - n
        out.append(last)
    return out


def _earlier_windows(strings: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each context and distance k before the anchor: does the passage that starts there occur in a document before ``first``?"""
    text = np.concatenate((strings[:, _ORDER + PASSAGE : _ORDER + PASSAGE + BEFORE][:, ::-1], strings[:, _ORDER : _ORDER + PASSAGE]), 1)
    hashes = np.zeros((len(text), BEFORE + 1), np.uint64)
    forth, back = powers(PRIME, 1 << 21), powers(INVERSE, 1 << 21)
    for a in range(0, len(text), 50_000):
        sums = np.zeros((len(text[a : a + 50_000]), text.shape[1] + 1), np.uint64)
        np.cumsum(_VALUES[text[a : a + 50_000]] * forth[: text.shape[1]], axis=1, out=sums[:, 1:])
        for k in range(BEFORE + 1):
            hashes[a : a + 50_000, k] = mix((sums[:, BEFORE - k + PASSAGE] - sums[:, BEFORE - k]) * back[BEFORE - k])
    k = np.arange(BEFORE + 1)
    whole = (k <= strings[:, -2:-1]) & (PASSAGE - k <= strings[:, -1:])
    row, column = np.nonzero(whole)
    h = hashes[row, column]
    order = np.argsort(h, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], h[order][1:] != h[order][:-1])))
    least = np.empty(len(h), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(first[row][order], starts), np.diff(np.append(starts, len(h))))
    out = np.zeros(whole.shape, bool)
    out[row, column] = least < first[row]
    return out


def _repeats(key: tuple, table: pa.Table) -> pa.Table:
    """Stretches of text (doc_id, start, size) that documents before theirs also have."""
    rows = [{c: _unpacked(v) for c, v in r.items() if c != "part"} for r in table.to_pylist()]
    runs = [(_decoded(r["shared"], r["tails"]), list(r["shared"])) for r in rows]
    order, shared = (np.array(x, np.int64) for x in merge_runs(runs))
    # Where in its own run each merged string stands, and then its copies.
    index = np.empty(len(order), np.int64)
    for r in range(len(runs)):
        mine = np.flatnonzero(order == r)
        index[mine] = np.arange(len(mine))
    firsts = np.concatenate(([0], np.cumsum([len(s) for s, _ in runs])))
    flat = firsts[order] + index
    copies = np.concatenate([np.frombuffer(r["copies"], np.uint32) for r in rows]).astype(np.int64)
    docs, places = (np.concatenate([np.frombuffer(r[c], np.int64) for r in rows]) for c in ("docs", "places"))
    starts = np.cumsum(copies) - copies
    n = copies[flat]
    at = np.repeat(starts[flat] - np.cumsum(n) + n, n) + np.arange(n.sum())
    docs, places = docs[at], places[at]

    new = shared < WIDTH
    context = np.repeat(np.cumsum(new) - 1, n)
    begins = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1])))
    first = np.minimum.reduceat(docs, begins)
    strings = np.frombuffer(b"".join(runs[r][0][i] for r, i in zip(order[new], index[new])), np.uint8).reshape(-1, WIDTH)
    before, after = strings[:, -2].astype(np.int64), strings[:, -1].astype(np.int64)
    later = docs > first[context]
    out = [(docs[later], (places - before[context])[later], (before + after)[context[later]])]

    anchor = np.cumsum(shared[new] < _ORDER + ANCHOR) - 1
    several = np.flatnonzero(np.bincount(anchor)[anchor] > 1)
    if len(several):
        seen = np.zeros((len(strings), BEFORE + 1), bool)
        seen[several] = _earlier_windows(strings[several], first[several])
        mine = np.flatnonzero(~later & seen.any(1)[context])
        flags = np.pad(seen[context[mine]], ((0, 0), (1, 1))).astype(np.int8)
        row, low = np.nonzero(np.diff(flags) == 1)
        high = np.nonzero(np.diff(flags) == -1)[1] - 1
        out.append((docs[mine[row]], places[mine[row]] - high, PASSAGE + high - low))
    doc_id, start, size = (np.concatenate(x) for x in zip(*out))
    return pa.table({"doc_id": pa.array(doc_id), "span": pa.array(start * 128 + size)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = buffers(batch.column("text"))
        rows = []
        for doc_id, a, b, spans in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:], batch.column("spans")):
            text, keep = data[a:b], np.ones(b - a, bool)
            if spans.is_valid:
                s = spans.values.to_numpy()
                keep[:] = s[0] != WHOLE
            if spans.is_valid and s[0] != WHOLE:
                steps = np.bincount(np.minimum(s // 128, b - a), minlength=b - a + 1) - np.bincount(np.minimum(s // 128 + s % 128, b - a), minlength=b - a + 1)
                keep = np.cumsum(steps)[:-1] == 0
            left = text[keep].tobytes()
            spans_ = int((~keep & np.concatenate(([True], keep[:-1]))).sum()) if b > a else 0
            rows.append((doc_id, len(text), len(text) - len(left), spans_, hashlib.sha256(left).hexdigest(), left))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a 50-byte string which a document with a smaller doc_id also has.

    ``docs`` needs doc_id and text; other columns are ignored.  Texts are their
    UTF-8 bytes, and passages are judged on the input, not on what is left.
    Returns per row doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256 and kept, the remaining bytes.  A null text is empty.  Rows
    without doc_id are returned whole and count for no other row.  Repeated rows
    lose the same bytes.  An empty table gives an empty result.
    """
    texts = ids_and_texts(docs)
    # A copy of a whole earlier document goes entirely and adds no passage of its own.
    named = texts.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size"))
    named = stored(named.where(f"size >= {PASSAGE}"))
    firsts = named.groupBy("hash", "size").agg(F.min("doc_id").alias("first"))
    copies = stored(named.join(firsts, ["hash", "size"]).where("doc_id > first").select("doc_id").distinct())
    known = texts.where("doc_id IS NOT NULL").join(small_enough(copies), "doc_id", "left_anti")
    spark = docs.sparkSession
    ranges = (named.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES
    bits = min(max(3, ranges.bit_length()), FILTER_BITS - 3)
    marks = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    share = len(marks) >> bits
    hashes = known.select("text").mapInArrow(partial(_exchange, bits=bits), "part int, hashes binary")
    mark = lambda key, table: _mark(key, table, bits)
    for part, found in hashes.groupBy("part").applyInArrow(mark, "part int, marks binary").toLocalIterator():  # 32 MB in all
        marks[part * share : (part + 1) * share] = np.frombuffer(found, np.uint8)
    runs = known.mapInArrow(
        partial(_runs, marks=spark.sparkContext.broadcast(marks.tobytes()), bits=bits),
        "part int, shared binary, tails binary, copies binary, docs binary, places binary",
    )
    spans = runs.groupBy("part").applyInArrow(_repeats, "doc_id long, span long").groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    spans = spans.unionByName(copies.select("doc_id", F.array(F.lit(WHOLE)).alias("spans")))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """``remove_repeated_passages`` over the whole ``documents`` table, with a digest of what is left."""
    return remove_repeated_passages(read_documents(spark, folder)).drop("kept")
