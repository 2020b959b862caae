"""Pack tokenised documents into sequences by vector best-fit.

Every sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths, which is what block-diagonal attention pays).
Pieces go in by falling length; each takes the open sequence that can hold it
under all three and scores best, by the norm of what would be left over or by
the dot product of demand and room.  A piece that fits nowhere opens a new one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.texts import ids_and_texts, read_documents, slices
from estate_analytics.llm.tokens import encoder, read_tokenizer
from estate_analytics.llm.storage import stored

END_ID = 1
GROUP = 20_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, tokens: int) -> Iterator[pa.RecordBatch]:
    end = np.array([END_ID], "<u4").tobytes()
    for batch in slices(batches):
        rows = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(definition).encode(batch.column("text"))):
            ids += end
            for k, at in enumerate(range(0, len(ids), 4 * tokens)):
                part = ids[at : at + 4 * tokens]
                rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3), by: str = "norm") -> np.ndarray:
    """The sequence number of each piece; ``capacity`` is (tokens, documents, attention cost).

    A piece that exceeds a capacity on its own still gets a sequence of its own.
    """
    full = np.array(capacity, float)
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / full
    scale = np.array(weights)
    left = np.empty((len(lengths), 3))
    place, n = np.empty(len(lengths), np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    least = need[order[-1]] if len(order) else None
    alive = np.empty(len(lengths), np.int64)
    held = 0  # alive[:held] are the sequences that can still take the shortest piece
    for at, i in enumerate(order):
        if at % 512 == 0:
            held_now = alive[:held][(left[alive[:held]] >= least - 1e-12).all(1)]
            held = len(held_now)
            alive[:held] = held_now
        room = left[alive[:held]]
        fits = np.flatnonzero((room >= need[i] - 1e-12).all(1))
        if len(fits):
            room = room[fits]
            score = ((room - need[i]) ** 2) @ scale if by == "norm" else -(room * need[i]) @ scale
            b = alive[fits[np.argmin(score)]]
        else:
            b = alive[held] = n
            left[b] = 1.0
            held += 1
            n += 1
        left[b] -= need[i]
        place[i] = b
    return place


def _pack(part: pd.DataFrame, capacity: tuple[int, int, int], by: str) -> pd.DataFrame:
    part = part.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
    place = best_fit(part["length"].to_numpy(), capacity, by=by)
    part["sequence_id"] = (part["part"].to_numpy() << 32) + place
    part["offset"] = part.groupby("sequence_id")["length"].cumsum() - part["length"]
    return part.drop(columns="part")


def pack_documents(
    docs: DataFrame, tokenizer: str, tokens: int = 4096, documents: int | None = None, attention: int | None = None, by: str = "norm"
) -> DataFrame:
    """Sequences of at most ``tokens`` tokens, ``documents`` pieces and ``attention`` cost.

    ``tokenizer`` is the tokenizer's JSON.  A document is its ids and one end
    id; only longer ones are cut, every ``tokens`` tokens.  Without the last two
    limits, only tokens bind.  Returns per piece doc_id, piece, start, length,
    ids_crc32, sequence_id and offset.  A null or empty text is one end id;
    repeated rows, and rows without doc_id, are packed like any others; an empty
    table packs nothing.

    Packing runs in random groups of about 20,000 pieces, which costs at most
    one part-filled sequence or so a group and keeps every task bounded.
    """
    pieces = stored(ids_and_texts(docs).mapInArrow(partial(_pieces, definition=tokenizer, tokens=tokens), PIECE))
    groups = max(1, math.ceil(pieces.count() / GROUP))
    capacity = (tokens, documents or tokens, attention or tokens**2)
    return (
        pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
        .groupBy("part")
        .applyInPandas(partial(_pack, capacity=capacity, by=by), PIECE + ", sequence_id long, offset long")
    )


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """``pack_documents`` over the whole ``documents`` table of a folder, with the default tokenizer."""
    return pack_documents(read_documents(spark, folder), read_tokenizer())
