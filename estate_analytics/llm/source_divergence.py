"""How a language's sources differ in their vocabulary, from exact counts of every term.

White space cuts texts into chunks such as ``word,`` or ``(word``.  Chunks are
counted per document, each distinct chunk of the corpus is split into terms
once, and its terms are joined back to the counts.  Only counts travel between
tasks, so a frequent word or a large source is a few rows per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.llm.storage import stored
from estate_analytics.llm.texts import buffers, read_documents, slices, word_spans

# A term is a run of letters A-Z and characters beyond ASCII; only A-Z are lower-cased.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1000  # Shares are whole billionths, found in three steps of this factor.
HELD_ROWS = 600_000
CELLS = 400_000  # Terms times sources that are compared at once.

# Each language's sources, their sums of counts plus the number of terms, and that of the language.
Sources = dict[str, tuple[list[str], np.ndarray, int]]


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Places where a run of equal keys begins."""
    changed = np.zeros(len(sorted_keys[0]), bool)
    changed[:1] = True
    for key in sorted_keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def _counted(lang: pa.Array, name: pa.Array, documents: tuple[np.ndarray, np.ndarray], counts: tuple[np.ndarray, pa.Array, np.ndarray], least: int) -> pa.RecordBatch:
    """A row for each name with up to ``least`` of its ``documents`` (row, document) and its sums of ``counts`` (row, source, n)."""
    row, document = documents
    order = np.lexsort((document, row))
    row, document = row[order], document[order]
    first = _starts(row, document)
    row, document = row[first], document[first]
    begin = _starts(row)
    few = np.arange(len(row)) - np.repeat(begin, np.diff(begin, append=len(row))) < least
    ends = lambda rows: pa.array(np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(name))))), pa.int32())

    sources = counts[1].dictionary_encode()
    key = counts[0] * len(sources.dictionary) + sources.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    begin = _starts(key[order])
    sums = np.add.reduceat(counts[2][order], begin) if len(begin) else np.empty(0, np.int64)
    held = pa.StructArray.from_arrays([sources.take(pa.array(order[begin])).dictionary_decode(), pa.array(sums, pa.int64())], ["source", "n"])
    return pa.RecordBatch.from_arrays([
        lang, name, pa.ListArray.from_arrays(ends(row[few]), pa.array(document[few], pa.int64())),
        pa.ListArray.from_arrays(ends(counts[0][order[begin]]), held),
    ], names=["lang", "name", "documents", "counts"])


def _merged(batches: list[pa.RecordBatch], least: int) -> pa.RecordBatch:
    """One row for all rows that agree in language and name."""
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()
    if not rows:
        return batches[0]
    lang, name, documents, counts = rows[0].columns
    codes = [c.dictionary_encode() for c in (lang, name)]
    _, first, row = np.unique(codes[0].indices.to_numpy().astype(np.int64) * len(codes[1].dictionary) + codes[1].indices.to_numpy(), return_index=True, return_inverse=True)
    entries = lambda lists: np.repeat(row, lists.value_lengths().to_numpy(zero_copy_only=False))
    held = counts.flatten()
    return _counted(
        lang.take(pa.array(first)), name.take(pa.array(first)), (entries(documents), documents.flatten().to_numpy()),
        (entries(counts), held.field("source"), held.field("n").to_numpy()), least,
    )


def _combined(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The same counts in fewer rows, merging up to ``HELD_ROWS`` at a time."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size > HELD_ROWS:
            held = [_merged(held, least)]
            size = len(held[0])
            if size > HELD_ROWS // 2:
                yield held.pop()
                size = 0
    if held:
        yield _merged(held, least)


def _chunks_of_texts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The chunks of each language in a few texts, counted per document."""
    for batch in slices(batches):
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs.tolist()):
            mine = batch.filter(pa.array(langs == lang))
            data, offsets = buffers(mine.column("text"))
            starts, ends, firsts = word_spans(data, offsets)
            inside = np.zeros(len(data) + 1, np.int8)
            inside[starts] = 1
            inside[ends] -= 1
            letters = data[np.cumsum(inside[:-1], dtype=np.int8) > 0] if len(starts) else data[:0]
            cuts = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
            words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(letters))]).dictionary_encode()
            # Sorting (chunk, document) as one number counts both.
            pairs = np.sort(words.indices.to_numpy().astype(np.int64) * len(mine) + np.repeat(np.arange(len(mine)), np.diff(firsts)))
            begin = _starts(pairs)
            chunk, document = np.divmod(pairs[begin], len(mine))
            n = np.diff(begin, append=len(pairs)).astype(np.int64)
            rows = mine.column("row").to_numpy()[document]
            sources = mine.column("source").take(pa.array(document))
            names = words.dictionary.cast(pa.string())
            yield _counted(pa.repeat(pa.scalar(lang, pa.string()), len(names)), names, (chunk, rows), (chunk, sources, n), least)


def _count_chunks(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    return _combined(_chunks_of_texts(batches, least), least)


def _terms_of_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of chunks under the names of their terms; equal chunks lie together and are split once."""
    last: tuple[str, list[str]] = "", []
    for batch in batches:
        chunks = batch.column("name").dictionary_encode()
        names = chunks.dictionary.to_pylist()
        terms = [last[1] if c == last[0] else TERM.findall(c.translate(LOWER)) for c in names]
        last = (names[-1], terms[-1]) if names else last
        per_row = chunks.indices.to_numpy()
        many = np.array([len(x) for x in terms], np.int64)
        begin = np.concatenate(([0], np.cumsum(many)))
        row = np.repeat(np.arange(len(batch)), many[per_row])
        within = np.arange(len(row)) - np.repeat(np.cumsum(many[per_row]) - many[per_row], many[per_row])
        split = batch.take(pa.array(row))
        flat = pa.array(list(chain.from_iterable(terms)), pa.string()).take(pa.array(begin[per_row[row]] + within))
        yield pa.RecordBatch.from_arrays([split.column("lang"), flat, split.column("documents"), split.column("counts")], names=split.schema.names)


def _split_chunks(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    return _combined(_terms_of_chunks(batches), least)


def _keep_terms(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Terms with at least ``least`` documents, from rows sorted by language and term."""

    def kept(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.filter(pa.array(rows.column("documents").value_lengths().to_numpy(zero_copy_only=False) >= least)).select(["lang", "name", "counts"])

    open_row: list[pa.RecordBatch] = []
    for batch in batches:
        if len(batch):
            rows = _merged([*open_row, batch], least)
            # The last term may go on in the next batch.
            ends = np.array([v == batch.column("name")[-1].as_py() for v in rows.column("name").to_pylist()]) & np.array([v == batch.column("lang")[-1].as_py() for v in rows.column("lang").to_pylist()])
            open_row = [rows.filter(pa.array(ends))]
            yield kept(rows.filter(pa.array(~ends)))
    yield from map(kept, open_row)


def count_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, counts): the terms that occur in at least ``least`` documents of a language.

    ``counts`` lists (source, n) for the sources that have the term.  Every row
    on the way lists all its documents or ``least`` of them, so the number of
    distinct ones is exact up to ``least``.
    """
    counts = "counts array<struct<source: string, n: long>>"
    schema = f"lang string, name string, documents array<long>, {counts}"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "text", "lang", "source")
    chunks = rows.mapInArrow(partial(_count_chunks, least=least), schema).repartition("name").sortWithinPartitions("name")
    terms = chunks.mapInArrow(partial(_split_chunks, least=least), schema).repartition("lang", "name").sortWithinPartitions("lang", "name")
    return terms.mapInArrow(partial(_keep_terms, least=least), f"lang string, term string, {counts}")


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / total), exact for totals below 9 * 10^15."""
    part, left = np.zeros(np.broadcast_shapes(count.shape, total.shape), np.int64), count + 1
    for _ in range(3):
        left = left * SCALE
        part, left = part * SCALE + left // total, left % total
    return part + 1


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _blocks(batches: Iterator[pa.RecordBatch], sources: Sources) -> Iterator[tuple]:
    """(lang, its terms, and row, source and count of each entry) for terms of one language at a time."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs.tolist()):
            mine = batch.filter(pa.array(langs == lang))
            at = {name: k for k, name in enumerate(sources[lang][0])}
            step = max(1, CELLS // len(at))
            for start in range(0, len(mine), step):
                part = mine.slice(start, step)
                held = part.column("counts").flatten()
                row = np.repeat(np.arange(len(part)), part.column("counts").value_lengths().to_numpy(zero_copy_only=False))
                column = np.array([at[s] for s in held.field("source").to_pylist()], np.int64)
                yield lang, part.column("term").to_pylist(), row, column, held.field("n").to_numpy()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (*[pa.string()] * 4, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["lang", "source", "part", "item", "value"])


def _pair_sums(batches: Iterator[pa.RecordBatch], sources: Sources) -> Iterator[pa.RecordBatch]:
    """Each pair of sources with its sum over the terms of a block; a source without a term has the share of count 0."""
    for lang, terms, row, column, n in _blocks(batches, sources):
        names, totals, _ = sources[lang]
        counts = np.zeros((len(terms), len(names)), np.int64)
        counts[row, column] = n
        p = shares(counts, totals)
        for k, name in enumerate(names):
            sums = _excess(p[:, k : k + 1], p).sum(0).tolist()
            rows = [(lang, name, "pair", other, value) for other, value in zip(names, sums) if other != name]
            if rows:
                yield _batch(rows)


def _frequent_terms(batches: Iterator[pa.RecordBatch], sources: Sources) -> Iterator[pa.RecordBatch]:
    """The terms whose share in a source is above that in its language."""
    for lang, terms, row, column, n in _blocks(batches, sources):
        names, totals, whole = sources[lang]
        total = np.add.reduceat(n, _starts(row))
        p, q = shares(n, totals[column]), shares(total, np.array(whole))[row]
        more = np.flatnonzero(p > q)
        rows = [(lang, names[column[k]], "term", terms[row[k]], f) for k, f in zip(more.tolist(), _excess(p[more], q[more]).tolist())]
        if rows:
            yield _batch(rows)


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the term shares of every source with the other sources and with the language as a whole.

    ``docs`` needs text, lang and source; other columns are ignored, and
    nulls in text, lang or source count as empty.  Every row is a document.  Terms in fewer than ``least`` documents of a language are left
    out.  With p and q the shares of a term in billionths, one added to every
    count, the distance is floor((p - q)^2 / q).  Returns lang, source, part,
    item, value and rank, from 1 by descending value, then item: part ``pair``
    has every other source of the language and the sum over all terms, part
    ``term`` the ``top`` terms that are more frequent here than in the language.
    A source without terms is compared too; an empty table gives an empty result.

    The driver holds one number per source.  The report has a row for every pair
    of a language's sources, so a corpus of very many sources is first grouped.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = stored(count_terms(texts, least))
    sums = {(r["lang"], r["source"]): r["n"] for r in terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n")).collect()}
    kept = {r["lang"]: r["count"] for r in terms.groupBy("lang").count().collect()}
    sources: Sources = {}
    groups = sorted(tuple(r) for r in texts.select("lang", "source").distinct().collect())
    for lang in {lang for lang, _ in groups}:
        names = [s for other, s in groups if other == lang]
        n = np.array([sums.get((lang, s), 0) for s in names], np.int64)
        sources[lang] = names, n + kept.get(lang, 0), int(n.sum()) + kept.get(lang, 0)
    result = "lang string, source string, part string, item string, value long"
    pairs = terms.mapInArrow(partial(_pair_sums, sources=sources), result)
    # A language without terms still has its pairs of sources, each with the sum 0.
    bare = texts.select("lang", "source").distinct().where(~F.col("lang").isin(list(kept)))
    zeros = bare.join(bare.withColumnRenamed("source", "item"), "lang").where("source <> item")
    pairs = pairs.unionByName(zeros.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    summed = pairs.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    frequent = terms.mapInArrow(partial(_frequent_terms, sources=sources), result)
    ranked = frequent.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return summed.withColumn("rank", F.row_number().over(best)).unionByName(ranked)


def documents_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """``audit_sources`` over the whole ``documents`` table of a folder."""
    return audit_sources(read_documents(spark, folder))
