"""Language-model scores from a probabilistic suffix tree over characters.

The tree holds contexts of up to six bytes.  A context is a candidate if it
makes up at least five millionths of the training text, and stays if its next
bytes diverge enough from those after its own shorter suffix.  Each context's
distribution is smoothed with the shorter one's, and every byte is scored by
the longest context in the tree that ends before it.

The tree runs as an automaton, for thousands of stretches of text side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.texts import buffers, ids_and_texts, read_documents, slices, word_hashes, word_spans
from estate_analytics.llm.storage import stored

DEPTH = 6
LEAST_SHARE = 5e-6
LEAST_GAIN = 6.0  # nats that a context must save over its suffix in the training text
COMMON_SHARE = 1e-5
FOLDS, HELD_OUT = 7, 2
STRETCH = 512


def _held_out(ids: list) -> np.ndarray:
    return np.array([i is not None and zlib.crc32(str(i).encode()) % FOLDS == HELD_OUT for i in ids], bool)


def _stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes in lower case, words joined by one space, and offsets.

    Each text follows ``DEPTH`` zeros and ends with a one, the end mark.
    """
    data, offsets = buffers(texts)
    starts, ends, firsts = word_spans(data, offsets)
    inner = np.ones(len(starts), bool)
    inner[firsts[1:][firsts[1:] > firsts[:-1]] - 1] = False  # no space after a text's last word
    size = ends - starts + inner
    docs = len(texts)
    lengths = np.diff(np.concatenate(([0], np.cumsum(size)))[firsts]) + DEPTH + 1
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    out = np.zeros(bounds[-1], np.uint8)
    out[bounds[1:] - 1] = 1
    doc = np.repeat(np.arange(docs), np.diff(firsts))
    to = np.cumsum(size) - size + (doc + 1) * DEPTH + doc
    step = np.repeat(to - starts, ends - starts)
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    at = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    chars = data[at]
    out[at + step] = np.where((chars >= 65) & (chars <= 90), chars + 32, np.maximum(chars, 2))
    out[(to + ends - starts)[inner]] = 32
    return out, bounds


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    k, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(k, kind="stable")
    k, n = k[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], k[1:] != k[:-1]))) if len(k) else np.empty(0, np.int64)
    return k[first], np.add.reduceat(n, first) if len(k) else n


def _counts(batches: Iterator[pa.RecordBatch], what: str, symbols: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Per task, how often each item occurs in the training texts: bytes, words, or runs of seven symbols."""
    keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for batch in slices(batches):
        texts = batch.column("text").filter(pa.array(~_held_out(batch.column("doc_id").to_pylist())))
        if what == "words":
            items = np.append(word_hashes(texts)[0].view(np.int64), np.zeros(len(texts), np.int64))
        elif what == "bytes":
            items = _stream(texts)[0]
            found = np.bincount(items[items > 0], minlength=256)
            keys.append(np.flatnonzero(found))
            counts.append(found[keys[-1]])
            continue
        else:
            stream = _stream(texts)[0]
            s = symbols[stream].astype(np.int64)
            items = s.copy()
            for k in range(1, DEPTH + 1):
                items[k:] |= s[:-k] << (6 * k)
            items = items[stream > 0]
        found, n = np.unique(items, return_counts=True)
        keys.append(found)
        counts.append(n)
        if len(keys) > 8:
            keys, counts = ([x] for x in _merge(keys, counts))
    k, n = _merge(keys, counts)
    for i in range(0, len(k), 500_000):
        yield pa.RecordBatch.from_arrays([pa.array(k[i : i + 500_000]), pa.array(n[i : i + 500_000])], names=["item", "n"])


def _totals(texts: DataFrame, what: str, symbols: np.ndarray | None = None) -> DataFrame:
    return texts.mapInArrow(partial(_counts, what=what, symbols=symbols), "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))


def grow_tree(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbol of each byte, next state, log10 probability), the last two indexed by state * 64 + symbol.

    At most 1 / ``LEAST_SHARE`` contexts of each length reach the driver.
    """
    seen = np.zeros(256)
    for item, n in _totals(texts, "bytes").collect():  # at most 255 rows
        seen[item] = n
    seen[:2] = 0
    frequent = np.argsort(-seen, kind="stable")[:62]
    symbols = np.full(256, 63, np.uint8)
    symbols[frequent] = np.arange(1, 63)
    symbols[:2] = 0
    level = stored(_totals(texts, "runs", symbols))
    total = level.agg(F.sum("n")).first()[0] or 0
    levels = []
    for depth in range(DEPTH, -1, -1):
        heavy = level.withColumn("context", F.shiftright("item", 6)).groupBy("context").agg(
            F.sum("n").alias("total"), F.collect_list(F.struct((F.col("item") % 64).alias("next"), "n")).alias("after")
        ).where(F.col("total") >= max(1, LEAST_SHARE * total)).selectExpr("context", "inline(after)").toPandas()
        counts = heavy.sort_values(["context", "next"])
        contexts, row = np.unique(counts["context"].to_numpy(np.int64), return_inverse=True)
        dense = np.zeros((len(contexts), 64), np.float32)
        dense[row, counts["next"].to_numpy(np.int64)] = counts["n"]
        levels.insert(0, (contexts, dense))
        if depth:
            level = level.withColumn("item", F.col("item") % (64**depth)).groupBy("item").agg(F.sum("n").alias("n"))
    return symbols, *_automaton(levels, np.where(np.arange(64) == 63, np.log10(256 - 64), 0).astype(np.float32))


def _automaton(levels: list[tuple[np.ndarray, np.ndarray]], rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smooth and prune the candidate contexts, level by level, and link the rest."""
    if not len(levels[0][0]):
        levels[0] = (np.zeros(1, np.int64), np.zeros((1, 64), np.float32))
    smooth, parents = [], []
    for d, (contexts, counts) in enumerate(levels):
        if d:
            up = np.searchsorted(levels[d - 1][0], contexts % 64 ** (d - 1))
            lower = smooth[d - 1][up]
        else:
            up, lower = np.zeros(1, np.int64), np.full((1, 64), 1 / 64, np.float32)
        kinds = np.maximum(1, (counts > 0).sum(1, keepdims=True))
        smooth.append((counts + kinds * lower) / (counts.sum(1, keepdims=True) + kinds))
        parents.append(up)
    keep = [np.zeros(len(c), bool) for c, _ in levels]
    keep[0][:] = True
    for d in range(len(levels) - 1, 0, -1):
        contexts, counts = levels[d]
        keep[d] |= (counts * np.log(smooth[d] / smooth[d - 1][parents[d]])).sum(1) >= LEAST_GAIN
        keep[d - 1][parents[d][keep[d]]] = True
        # The automaton also needs the context that comes one byte earlier.
        keep[d - 1][np.searchsorted(levels[d - 1][0], contexts[keep[d]] >> 6)] = True
    firsts = np.concatenate(([0], np.cumsum([k.sum() for k in keep])))
    kept = [c[k] for (c, _), k in zip(levels, keep)]
    following = np.zeros((firsts[-1], 64), np.int32)
    for d, contexts in enumerate(kept):
        grown = (contexts[:, None] << 6) + np.arange(64)
        for size in range(min(d + 1, len(levels) - 1) + 1):
            want, held = grown % 64**size, kept[size]
            if len(held):
                at = np.minimum(np.searchsorted(held, want), len(held) - 1)
                following[firsts[d] : firsts[d + 1]] = np.where(held[at] == want, firsts[size] + at, following[firsts[d] : firsts[d + 1]])
    scores = np.log10(np.concatenate([s[k] for s, k in zip(smooth, keep)])) - rare
    return following.ravel(), scores.astype(np.float32).ravel()


def _walk(stream: np.ndarray, symbols: np.ndarray, following: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """log10 probability of every position of a stream; each stretch first reads the bytes before it."""
    lanes = -(-len(stream) // STRETCH)
    padded = np.zeros(DEPTH + lanes * STRETCH, np.uint8)
    padded[DEPTH : DEPTH + len(stream)] = symbols[stream]
    steps = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, DEPTH + STRETCH)[::STRETCH].T)
    state = np.zeros(lanes, np.int32)
    out = np.empty((STRETCH, lanes), np.float32)
    for k, symbol in enumerate(steps):
        at = state * np.int32(64) + symbol
        if k >= DEPTH:
            out[k - DEPTH] = scores[at]
        state = following[at]
    return out.T.ravel()[: len(stream)]


def _score(batches: Iterator[pa.RecordBatch], tree: tuple[np.ndarray, np.ndarray, np.ndarray], common: np.ndarray, logs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document: model score, tokens, and over its common words the count and the sum of log10(c + 1); then its other words."""
    for batch in slices(batches):
        texts = batch.column("text")
        stream, bounds = _stream(texts)
        by_char = np.where(stream > 0, _walk(stream, *tree), 0).astype(float)
        score = np.add.reduceat(by_char, bounds[:-1])
        words, firsts = word_hashes(texts)
        words = words.view(np.int64)
        at = np.minimum(np.searchsorted(common, words), max(0, len(common) - 1))
        hit = common[at] == words if len(common) else np.zeros(len(words), bool)
        sums = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[firsts])
        others = np.split(words, firsts[1:-1])
        found = np.split(hit, firsts[1:-1])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"), batch.column("doc_id"), pa.array(_held_out(batch.column("doc_id").to_pylist())), pa.array(np.diff(firsts) + 1), pa.array(score),
                pa.array(sums(hit)), pa.array(sums(np.where(hit, logs[at] if len(common) else 0.0, 0.0))), pa.array([w[~f] for w, f in zip(others, found)], pa.list_(pa.int64())),
            ],
            names=["row", "doc_id", "held_out", "n_tokens", "score", "n_known", "known_score", "others"],
        )


def score_documents(docs: DataFrame) -> DataFrame:
    """log10 probabilities of whole texts under a suffix tree, beside those under word counts.

    Documents whose crc32 of the doc_id's text leaves 2 when divided by 7 are
    held out; the others train both models.  ``docs`` needs doc_id and text;
    other columns are ignored.  Returns per row doc_id, held_out, n_tokens (words
    and one end), n_known (tokens that the training texts have), train_tokens,
    base_score (unigrams with add-one smoothing) and score.  A null or empty text
    is just an end.  Rows without doc_id train and are scored.  Repeated rows
    stay; an empty table gives an empty result.
    """
    texts = ids_and_texts(docs)
    tree = grow_tree(texts)
    words = stored(_totals(texts, "words"))
    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # At most 1 / COMMON_SHARE words are that common; they are looked up in place, only the others are joined.
    common = words.where((F.col("n") >= max(2, COMMON_SHARE * n)) & (F.col("item") != 0)).toPandas().sort_values("item")
    ends = (words.where("item = 0").first() or (0, 0))[1]
    schema = "row long, doc_id long, held_out boolean, n_tokens long, score double, n_known long, known_score double, others array<long>"
    scored = stored(
        texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            partial(_score, tree=tree, common=common["item"].to_numpy(np.int64), logs=np.log10(common["n"].to_numpy(float) + 1)), schema
        )
    )
    rare = (
        scored.select("row", F.explode("others").alias("item")).join(words, "item")
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_score"))
    )
    return scored.drop("others").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("known_score") + F.coalesce("more_score", F.lit(0.0)) + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        "score",
    )


def documents_scored(spark: SparkSession, folder: str) -> DataFrame:
    """``score_documents`` over the whole ``documents`` table of a folder."""
    return score_documents(read_documents(spark, folder))
