"""Language identification with one character language model per language.

Each model is an interpolated Kneser-Ney model over ``ORDER`` characters, fitted
on a bounded sample.  The n-grams of all languages share sorted arrays of their
hashes, with a column of log probabilities per language, so a text is looked up
once for all of them.  The language with the lowest cross-entropy per character
wins.  Texts kept out of the fit calibrate the score and the limit above which a
text is unlike every learned language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.texts import powers, read_documents, slices

ORDER = 4
SAMPLE_CHARS = 2_000_000
FOLDS, HELD_OUT = 4, 2
CALIBRATION = 8  # One sampled document in eight calibrates and isn't learned.
MODEL_CELLS = 50_000_000  # N-grams times languages; rare n-grams are dropped from larger models.
LIMIT = 0.999  # This share of a language's calibration texts lies below its limit.
UNKNOWN = "und"
START = "\uffff"  # A noncharacter stands for the places before a text.
_FACTOR = 0xD1342543DE82EF95


class Level(NamedTuple):
    """N-grams of one length: sorted hashes with log probabilities, and the sorted contexts with log back-off weights."""

    grams: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    levels: list[Level]  # By length, from 1.
    limits: np.ndarray
    sharpness: float


def _hashes(points: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` characters that end at each place from ``size - 1`` on."""
    out = np.zeros(len(points) - size + 1, np.uint64)
    with np.errstate(over="ignore"):
        for k, factor in enumerate(powers(_FACTOR, 8)[:size][::-1]):
            out += points[k : k + len(out)].astype(np.uint64) * factor
    return out


def _points(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all texts, each after ``ORDER - 1`` start marks; the places of real ones, and their texts."""
    pad = START * (ORDER - 1)
    points = np.frombuffer((pad + pad.join(texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where((points >= 65) & (points <= 90), points + 32, points)
    sizes = np.array([len(t) for t in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    return points, np.arange(len(text)) + (text + 1) * (ORDER - 1), text


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) of the characters and the ``ORDER - 1`` before them."""
    counts: dict[str, Counter] = {}
    for batch in slices(batches):
        langs = np.array(batch.column("lang").to_pylist(), object)
        points, places, text = _points(batch.column("text").to_pylist())
        for lang in set(langs.tolist()):
            ends = places[(langs == lang)[text]]
            grams = np.stack([points[ends - ORDER + 1 + k] for k in range(ORDER)], 1) if len(ends) else np.empty((0, ORDER), np.uint32)
            hashes = _hashes(points, ORDER)[ends - ORDER + 1]
            _, first, n = np.unique(hashes, return_index=True, return_counts=True)
            names = [g.tobytes() for g in grams[first].astype("<u4")]
            counts.setdefault(lang, Counter()).update(dict(zip(names, n.tolist())))
    for lang, found in counts.items():
        yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(found)), pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], names=["lang", "gram", "n"])


def _table(keys: np.ndarray, owner: np.ndarray, values: np.ndarray, languages: int, empty: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and a row for each with one value per language."""
    found, at = np.unique(keys, return_inverse=True)
    out = np.full((len(found), languages), empty, np.float64)
    out[at, owner] = values
    return found, out


def fit(counts: list[tuple[np.ndarray, np.ndarray]]) -> list[Level]:
    """Interpolated Kneser-Ney levels from each language's (n-grams as rows of characters, counts).

    The longest n-grams are counted as they occur, shorter ones by the number of
    different characters before them.  Each count loses a discount, and what is
    lost goes to the next shorter context.
    """
    languages = len(counts)
    levels: list[Level] = []
    tables = []
    for grams, n in counts:
        own = [(grams, n.astype(np.float64))]
        while own[0][0].shape[1] > 1:
            shorter, times = np.unique(own[0][0][:, 1:], axis=0, return_counts=True)
            own.insert(0, (shorter, times.astype(np.float64)))
        tables.append(own)
    for size in range(1, ORDER + 1):
        keys, owners, backoff, contexts, holders, weights, rests = [], [], [], [], [], [], []
        for lang, own in enumerate(tables):
            grams, n = own[size - 1]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            hashes = _hashes(grams.ravel(), size)[::size] if len(grams) else np.empty(0, np.uint64)
            before = _hashes(grams[:, :-1].ravel(), size - 1)[:: size - 1] if size > 1 and len(grams) else np.zeros(len(grams), np.uint64)
            context, at = np.unique(before, return_inverse=True)
            total, kinds = np.bincount(at, n, len(context)), np.bincount(at, minlength=len(context))
            keys.append(hashes)
            owners.append(np.full(len(hashes), lang))
            backoff.append((n - discount) / total[at])
            contexts.append(context)
            holders.append(np.full(len(context), lang))
            weights.append(np.log(discount * kinds / total))
            rests.append(grams)
        held, weight = _table(np.concatenate(contexts), np.concatenate(holders), np.concatenate(weights), languages, 0.0)
        found, direct = _table(np.concatenate(keys), np.concatenate(owners), np.concatenate(backoff), languages, 0.0)
        level = Level(found, direct, held, weight)
        # Every n-gram of the table gets its full probability in every language, seen there or not.
        _, first = np.unique(np.concatenate(keys), return_index=True)
        grams = np.concatenate(rests)[first]
        lower = look_up(levels, grams[:, 1:].ravel(), size - 1) if size > 1 else np.full((len(grams), languages), -np.log(0x110000))
        rest = _weights(level, grams[:, :-1].ravel(), size - 1)
        levels.append(Level(found, np.log(direct + np.exp(rest + lower)).astype(np.float32), held, weight.astype(np.float32)))
    return levels


def _weights(level: Level, points: np.ndarray, size: int) -> np.ndarray:
    """Log back-off weights of contexts given as rows of ``size`` characters laid end to end; 0 for unseen ones."""
    hashes = _hashes(points, size)[::size] if size else np.zeros(1, np.uint64)
    return _find(hashes, level.contexts, level.weights)


def _find(hashes: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where((keys[at] == hashes)[:, None], values[at], 0)


def look_up(levels: list[Level], points: np.ndarray, size: int) -> np.ndarray:
    """Log probability in each language of the last of every ``size`` characters, given those before it."""
    rows = points.reshape(-1, size)
    level = levels[size - 1]
    hashes = _hashes(points, size)[::size] if len(rows) else np.empty(0, np.uint64)
    at = np.minimum(np.searchsorted(level.grams, hashes), len(level.grams) - 1)
    out = level.probabilities[at]
    missing = np.flatnonzero(level.grams[at] != hashes)
    if len(missing):
        rest = rows[missing]
        lower = look_up(levels, rest[:, 1:].ravel(), size - 1) if size > 1 else -np.log(0x110000)
        out[missing] = _weights(level, rest[:, :-1].ravel(), size - 1) + lower
    return out


def entropies(texts: list[str], levels: list[Level]) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character (nats) of each text in each language, and the texts' lengths."""
    points, places, text = _points(texts)
    level = levels[-1]
    hashes = _hashes(points, ORDER)[places - ORDER + 1] if len(places) else np.empty(0, np.uint64)
    at = np.minimum(np.searchsorted(level.grams, hashes), len(level.grams) - 1)
    missing = np.flatnonzero(level.grams[at] != hashes)
    sizes = np.bincount(text, minlength=len(texts))
    sums = np.zeros((len(texts), level.probabilities.shape[1]))
    found = level.probabilities[at]
    if len(missing):
        ends = places[missing]
        found[missing] = look_up(levels, np.stack([points[ends - ORDER + 1 + k] for k in range(ORDER)], 1).ravel(), ORDER)
    for lang in range(sums.shape[1]):
        sums[:, lang] = np.bincount(text, found[:, lang], len(texts))
    return -sums / np.maximum(1, sizes)[:, None], sizes


def _confidence(entropy: np.ndarray, sizes: np.ndarray, sharpness: float) -> np.ndarray:
    """Share of each language, from its distance to the best one; longer texts are surer."""
    apart = (entropy - entropy.min(1, keepdims=True)) * np.sqrt(sizes)[:, None] * sharpness
    share = np.exp(-np.minimum(apart, 700))
    return share / share.sum(1, keepdims=True)


def _measure(batches: Iterator[pa.RecordBatch], levels: list[Level]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        entropy, sizes = entropies(batch.column("text").to_pylist(), levels)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(entropy.tolist(), pa.list_(pa.float64())), pa.array(sizes, pa.int64())], names=["lang", "entropy", "size"])


def _remainder(by: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % by


def fit_languages(texts: DataFrame, chars: int = SAMPLE_CHARS) -> Model | None:
    """A model of every language in ``texts`` (doc_id, text, lang), or None without any.

    About ``chars`` characters of each language are learned: whole documents,
    drawn by a hash of their ids.  Documents whose crc32 of the doc_id's text
    leaves 2 when divided by 4 are never used, nor are those without a language.
    """
    usable = texts.where("lang IS NOT NULL AND text <> ''").where(F.coalesce(_remainder(FOLDS), F.lit(0)) != HELD_OUT)
    lengths = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect()}
    if not lengths:
        return None
    languages = sorted(lengths)
    rates = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, chars / lengths[k]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.where(draw < rates[F.col("lang")])
    held_back = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION)) == 0
    counts = sample.where(~held_back).select("text", "lang").mapInArrow(_count_grams, "lang string, gram binary, n long")
    rows = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    owner = np.array(rows.column("lang").to_pylist(), object)
    grams = np.frombuffer(b"".join(rows.column("gram").to_pylist()), "<u4").reshape(-1, ORDER)
    n = rows.column("n").to_numpy()
    languages = [k for k in languages if (owner == k).any()]
    if not languages:
        return None
    least = 1
    while len(np.unique(_hashes(grams.ravel(), ORDER)[::ORDER])) * len(languages) > MODEL_CELLS:
        least += 1
        owner, grams, n = owner[n >= least], grams[n >= least], n[n >= least]
    levels = fit([(grams[owner == lang], n[owner == lang]) for lang in languages])
    schema = "lang string, entropy array<double>, size long"
    seen = [r for r in sample.where(held_back).select("text", "lang").mapInArrow(partial(_measure, levels=levels), schema).collect() if r["lang"] in languages]
    limits, sharpness = np.full(len(languages), np.inf), 1.0
    if seen:
        entropy, sizes = np.array([r["entropy"] for r in seen]), np.array([r["size"] for r in seen])
        own = np.array([languages.index(r["lang"]) for r in seen])
        right = entropy[np.arange(len(own)), own]
        limits = np.array([np.quantile(right[own == k], LIMIT) if (own == k).any() else np.inf for k in range(len(languages))])
        loss = lambda s: -np.log(np.maximum(1e-12, _confidence(entropy, sizes, s)[np.arange(len(own)), own])).mean()
        sharpness = min((2.0**k for k in range(-8, 5)), key=loss)
    return Model(languages, levels, limits, sharpness)


def _identify(batches: Iterator[pa.RecordBatch], model: Model | None) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        known = np.array(batch.column("has_letter").to_pylist(), bool)
        names, score, unlike = np.full(len(known), UNKNOWN, object), np.zeros(len(known)), np.ones(len(known), bool)
        if model and known.any():
            entropy, sizes = entropies(batch.column("text").filter(pa.array(known)).to_pylist(), model.levels)
            best = entropy.argmin(1)
            names[known] = np.array(model.languages, object)[best]
            score[known] = _confidence(entropy, sizes, model.sharpness).max(1)
            unlike[known] = entropy.min(1) > model.limits[best]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(score), pa.array(unlike)], names=["doc_id", "held_out", "lang_pred", "score", "rejected"])


def identify_languages(docs: DataFrame, chars: int = SAMPLE_CHARS) -> DataFrame:
    """Predict each text's language, learning from the texts of ``docs`` that carry a language code.

    ``docs`` needs doc_id, text and lang; other columns are ignored, and only
    texts enter a prediction.  Returns per row doc_id, held_out (never learned
    from), lang_pred, score (0 to 1, the share of the predicted language) and
    rejected: true if the text is further from its language than nearly all
    texts that calibrate the limit.  A null or empty text, or one without a
    letter, gets ``und``, score 0 and is rejected; so does every text if no row
    has a language.  Repeated rows stay; an empty table gives an empty result.
    """
    text = F.col("text").cast("string")
    model = fit_languages(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.col("lang").cast("string").alias("lang")), chars)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(_remainder(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    return rows.mapInArrow(partial(_identify, model=model), "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean")


def documents_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``identify_languages`` over the whole ``documents`` table of a folder."""
    return identify_languages(read_documents(spark, folder))
