"""Quality rules: repetition limits, and divergence from the documents' own languages.

A language's reference is the distribution of character classes and of its
most frequent short words, counted over all documents that carry its code.  A
document is compared with the references by Jensen-Shannon distance and judged
by the nearest one, so a wrong language code rejects nothing.  Each comparison
needs a minimum length, below which a histogram says too little; a language
with too little text has no reference, and its documents aren't judged by others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.llm.texts import buffers, read_documents, slices, word_hashes, word_spans

COMMON_WORDS = 40
WORD_BYTES = 6
LANGUAGE_CHARS = 10_000
MIN_CHARS, MIN_WORDS = 200, 50
MAX_CHAR_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.45

# Character classes of UTF-8 bytes: other, a-z, A-Z, 0-9, white space, sentence
# marks, further symbols, and (first bytes of) characters beyond ASCII.
_CLASS = np.zeros(256, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3
_CLASS[[32, *range(9, 14)]] = 4
_CLASS[[ord(c) for c in ".,;:?'\"-()"]] = 5
_CLASS[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 6
_CLASS[192:] = 7
CLASSES = 8
_FIRST = np.ones(256, bool)
_FIRST[128:192] = False
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _short_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words of up to six bytes as integers, in lower case without a full stop or comma; 0 for longer ones."""
    last = data[ends - 1]
    size = ends - starts - ((last == 46) | (last == 44))
    padded = np.concatenate((data, np.zeros(WORD_BYTES, np.uint8)))
    out = np.zeros(len(starts), np.int64)
    for k in range(WORD_BYTES):
        byte = padded[starts + k].astype(np.int64)
        byte += 32 * ((byte >= 65) & (byte <= 90))
        out = np.where(k < size, out << 8 | byte, out)
    return np.where(size <= WORD_BYTES, out, 0)


def _classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Characters of each class in each text; continuation bytes don't count."""
    first = _FIRST[data]
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[first]
    return np.bincount(doc * CLASSES + _CLASS[data[first]], minlength=(len(offsets) - 1) * CLASSES).reshape(-1, CLASSES)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and language: characters by class (kind 0) and occurrences of short words (kind 1)."""
    totals: dict[str, tuple[np.ndarray, Counter]] = {}
    for batch in slices(batches):
        texts, langs = batch.column("text"), np.array(batch.column("lang").to_pylist(), object)
        data, offsets = buffers(texts)
        starts, ends, firsts = word_spans(data, offsets)
        words, classes = _short_words(data, starts, ends), _classes(data, offsets)
        for lang in set(langs):
            held = totals.setdefault(lang, (np.zeros(CLASSES, np.int64), Counter()))
            mine = langs == lang
            held[0][:] += classes[mine].sum(0)
            found, n = np.unique(words[np.repeat(mine, np.diff(firsts))], return_counts=True)
            held[1].update(dict(zip(found.tolist(), n.tolist())))
    rows = [(lang, 0, k, int(n)) for lang, (c, _) in totals.items() for k, n in enumerate(c)]
    rows += [(lang, 1, w, n) for lang, (_, words) in totals.items() for w, n in words.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.int64(), pa.int64()))], names=["lang", "kind", "item", "n"])


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(class shares, common words, their shares and that of all other words) of each language.

    Languages with fewer than ``LANGUAGE_CHARS`` characters give none, however
    large the others are; each has 40 words at most.
    """
    schema = "lang string, kind int, item long, n long"
    totals = docs.select("text", "lang").mapInArrow(_count, schema).groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("lang", "kind")
    best = group.orderBy(F.desc("n"), "item")
    rows = (
        totals.withColumn("total", F.sum("n").over(group)).withColumn("lang_rank", F.row_number().over(best))
        .where(f"kind = 0 OR (item <> 0 AND lang_rank <= {COMMON_WORDS + 1})").drop("lang_rank").collect()
    )
    chars = {r["lang"]: r["total"] for r in rows if r["kind"] == 0}
    out = {}
    for lang in sorted(k for k, n in chars.items() if n >= LANGUAGE_CHARS):
        classes = np.zeros(CLASSES)
        for r in rows:
            if r["lang"] == lang and r["kind"] == 0:
                classes[r["item"]] = r["n"] / r["total"]
        words = sorted((r["item"], r["n"] / r["total"]) for r in rows if r["lang"] == lang and r["kind"] == 1)
        shares = np.array([s for _, s in words])
        out[lang] = classes, np.array([w for w, _ in words], np.int64), np.append(shares, 1 - shares.sum())
    return out


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) between each row of ``p`` and the distribution ``q``."""
    m = (p + q) / 2
    part = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(m > 0, m, 1)), 0).sum(-1)
    return np.sqrt(np.maximum(0, part(p) + part(np.broadcast_to(q, p.shape))) / 2)


def _repeated_lines(text: str) -> int:
    seen: set[str] = set()
    n = 0
    for line in text.split("\n"):
        if line.strip(" \t\r\x0b\x0c"):
            n += line in seen
            seen.add(line)
    return n


def _repeated_words(words: np.ndarray) -> int:
    """Words inside 3-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    windows = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(0x9E3779B97F4A7C15) + words[2:] * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    at = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[at + k] = True
    return int(covered.sum())


def _verdicts(texts: pa.Array, langs: pa.Array, references: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """The columns of ``RESULT`` for many texts and their language codes."""
    data, offsets = buffers(texts)
    starts, ends, firsts = word_spans(data, offsets)
    hashes, _ = word_hashes(texts, lower=False)
    n_words = np.diff(firsts)
    chars = np.concatenate(([0], np.cumsum(_FIRST[data])))
    sums = lambda x, cut: np.diff(np.concatenate(([0], np.cumsum(x)))[cut])
    word_chars = sums(chars[ends] - chars[starts], firsts)
    symbols = sums(_SYMBOL[data], offsets)
    lines = [_repeated_lines(t) for t in texts.to_pylist()]
    repeats = np.array([_repeated_words(hashes[a:b]) for a, b in zip(firsts[:-1], firsts[1:])], np.int64)
    failed = (n_words < 50) | (100 * repeats > 50 * n_words)

    classes, words = _classes(data, offsets), _short_words(data, starts, ends)
    doc = np.repeat(np.arange(len(texts)), n_words)
    by_char, by_word = np.ones(len(texts)), np.ones(len(texts))
    for shares, common, word_shares in references.values():
        by_char = np.minimum(by_char, divergence(classes / np.maximum(1, classes.sum(1, keepdims=True)), shares))
        if len(common):
            at = np.minimum(np.searchsorted(common, words), len(common) - 1)
            at = np.where(common[at] == words, at, len(common))
            own = np.bincount(doc * (len(common) + 1) + at, minlength=len(texts) * (len(common) + 1)).reshape(len(texts), -1)
            by_word = np.minimum(by_word, divergence(own / np.maximum(1, n_words)[:, None], word_shares))
    strange = (classes.sum(1) >= MIN_CHARS) & (by_char > MAX_CHAR_DISTANCE) | (n_words >= MIN_WORDS) & (by_word > MAX_WORD_DISTANCE)
    known = np.array([lang in references for lang in langs.to_pylist()], bool)
    return [n_words, word_chars, symbols, np.array(lines, np.int64), repeats, failed, ~failed & ~(strange & known), by_char, by_word]


def _judge(batches: Iterator[pa.RecordBatch], references: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        columns = map(pa.array, _verdicts(batch.column("text"), batch.column("lang"), references))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *RESULT])


def _keep(batches: Iterator[pa.RecordBatch], references: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts, langs = (batch.column(c).fill_null("") for c in ("text", "lang"))
        yield batch.filter(pa.array(_verdicts(texts, langs, references)[RESULT.index("kept")]))


RESULT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance"]


def _texts_and_languages(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of each document: ``kept`` is false for text that resembles no language.

    ``docs`` needs doc_id, text and lang; other columns are ignored.  Returns per
    row doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 50 words, or over half of them in repeated 3-word
    windows), kept, char_distance and word_distance.  A null or empty text has
    no words and fails.  Null languages form one reference of their own; a
    language too small for a reference rejects nothing by divergence.
    Repeated rows stay; an empty table gives an empty result.
    """
    texts = _texts_and_languages(docs)
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, char_distance double, word_distance double"
    return texts.mapInArrow(partial(_judge, references=language_references(texts)), schema)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge_quality`` keeps."""
    return docs.mapInArrow(partial(_keep, references=language_references(_texts_and_languages(docs))), docs.schema)


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """``judge_quality`` over the whole ``documents`` table of a folder."""
    return judge_quality(read_documents(spark, folder))
