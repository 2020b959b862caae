"""Words and shingles of whole texts, computed for many texts at once with NumPy.

Texts are read as UTF-8 bytes.  A word is a maximal run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return; A-Z count
as a-z.  Hashes have 64 bits and do not depend on the machine or the batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 500_000

PRIME = 0x9E3779B97F4A7C15 & ~3 | 3
INVERSE = pow(PRIME, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_BYTE = _BYTE[LOWER]


@lru_cache(maxsize=4)
def powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a factor, modulo 2^64."""
    powers = np.full(n, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added as long as ``docs`` has such a column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """Only (doc_id long, text string), so other columns never clash; a null text becomes empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``most`` bytes of ``text`` (or one longer text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum([len(x) for x in _views(batch.column("text"))])
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column without nulls; text i is bytes[offsets[i]:offsets[i + 1]]."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _views(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = buffers(texts)
    return [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in the bytes of many texts, and each text's first word."""
    inside = np.concatenate(([False], ~_BLANK[data], [False]))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and offsets: text i has words offsets[i] to offsets[i + 1]."""
    data, offsets = buffers(texts)
    starts, ends, firsts = word_spans(data, offsets)
    # A polynomial over the bytes; dividing by the start's power makes it independent of the position.
    size = 1 << max(SLICE_BYTES.bit_length(), len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_BYTE if lower else _BYTE)[data] * powers(PRIME, size)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, size)[starts]), firsts


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct ``size``-word shingles.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    words, offsets = word_hashes(texts)
    with np.errstate(over="ignore"):
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            runs = mix(runs * np.uint64(PRIME) + words[k : k + len(runs)])
        out = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            if b - a >= size:
                found = np.sort(runs[a : b - size + 1])
                out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
            elif b > a:
                one = np.uint64(b - a)
                for w in words[a:b]:
                    one = mix(one * np.uint64(PRIME) + w)
                out.append(np.array([one], np.uint64))
            else:
                out.append(np.empty(0, np.uint64))
    return out
