"""Choose documents so that sources take given shares of a token budget.

Weights form a tree: domains, their languages, their sources.  The budget runs
down it in proportion.  A leaf takes no more tokens than it holds times the
epochs allowed; what it can't take goes to its siblings first, and only what
they can't take either returns to the level above.

Each leaf then takes whole epochs and a prefix of one more, in an order fixed
by a seed, the epoch and the doc_id.  The prefix's end is found from sums over
buckets of that order, so no leaf is ever sorted or summed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.llm.texts import read_documents
from estate_analytics.llm.storage import stored

LEVELS = ("domain", "lang", "source")
BUCKETS = 1_000
MAX_LEAVES = 100_000


def share_out(budget: float, parts: dict, supply: dict) -> dict:
    """Split ``budget`` over keys in proportion to ``parts``, none above its ``supply``."""
    out = dict.fromkeys(supply, 0.0)
    open_keys = {k for k in supply if parts.get(k, 0) > 0 and supply[k] > 0}
    while open_keys and budget > 1e-6:
        total = sum(parts[k] for k in open_keys)
        full = {k for k in open_keys if out[k] + budget * parts[k] / total >= supply[k]}
        if not full:
            for k in open_keys:
                out[k] += budget * parts[k] / total
            break
        for k in full:
            budget -= supply[k] - out[k]
            out[k] = supply[k]
        open_keys -= full
    return out


def budget_leaves(budget: float, supply: dict[tuple, float], weights: dict[tuple, float], depth: int = 0) -> dict[tuple, float]:
    """Tokens for each leaf (a tuple of names, outermost first).

    ``weights`` maps any node, as a tuple of names from the top, to its share
    among its siblings; a node that isn't named has weight 1.
    """
    if depth == len(next(iter(supply), ())):
        return {leaf: min(budget, n) for leaf, n in supply.items()}
    below: dict[tuple, dict] = {}
    for leaf, n in supply.items():
        below.setdefault(leaf[: depth + 1], {})[leaf] = n
    quota = share_out(budget, {k: weights.get(k, 1.0) for k in below}, {k: sum(v.values()) for k, v in below.items()})
    return {leaf: n for k, leaves in below.items() for leaf, n in budget_leaves(quota[k], leaves, weights, depth + 1).items()}


def fullest_budget(supply: dict[tuple, float], weights: dict[tuple, float]) -> float:
    """The largest budget that still holds the other domains to their shares beside the one of the largest weight.

    That domain is used in full.  Another one gives its share or, if it is short, all it has.
    """
    held: dict[str, float] = {}
    for leaf, n in supply.items():
        held[leaf[0]] = held.get(leaf[0], 0) + n
    parts = {k: weights.get((k,), 1.0) for k, n in held.items() if n}
    if not parts:
        return 0.0
    main = max(parts, key=lambda k: (parts[k], held[k]))
    return held[main] * sum(parts.values()) / parts[main] * (1 + 1e-9)  # rounding must not leave a rest of it


def mix_sources(
    docs: DataFrame, weights: dict[tuple, float], domains: dict[str, str], share: float | None = 0.8, epochs: int = 1, seed: int = 42, mix: str = "mix"
) -> DataFrame:
    """Documents with the number of copies that bring each source to its target share.

    ``docs`` needs doc_id, text, lang and source.  ``domains`` names the domain
    of a source ("other" for the rest); ``weights`` is as in ``budget_leaves``.
    The budget is ``share`` of all tokens, which are words here; without a share
    it is the ``fullest_budget``.  All columns of
    ``docs`` come back, with a struct of domain, tokens and copies (1 to
    ``epochs``) under the name ``mix``, which ``docs`` must not have; documents
    that no epoch takes are left out.

    The document on which a quota ends is taken whole, and so is one without a
    word when its place in the order is reached.  Nulls in lang or source are
    sources of their own.  Repeated rows share their place.  An empty table
    gives an empty result.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    source = text("source")
    domain = F.lit("other")
    if domains:
        domain = F.coalesce(F.create_map(*(F.lit(x) for pair in domains.items() for x in pair))[source], domain)
    tokens = F.regexp_count(text("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    # The documents travel as one struct, so their own columns never clash with those of the work.
    held = docs.select(
        F.struct(*docs.columns).alias("row"), F.coalesce("doc_id", F.lit(-1)).alias("id"),
        domain.alias("domain"), text("lang").alias("lang"), source.alias("source"), tokens.alias("tokens"),
    )
    # Only these narrow rows are summed; the documents themselves are never shuffled.
    narrow = stored(held.select(*LEVELS, "tokens", "id"))
    leaves = narrow.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")).limit(MAX_LEAVES + 1).collect()
    if len(leaves) > MAX_LEAVES:
        raise ValueError(f"more than {MAX_LEAVES} leaves in the mixing tree")
    supply = {tuple(r[c] for c in LEVELS): r["tokens"] for r in leaves}
    most = {k: n * epochs for k, n in supply.items()}
    quota = budget_leaves(fullest_budget(most, weights) if share is None else share * sum(supply.values()), most, weights)
    rows = [(*k, int(quota[k] // n) if n else 0, float(quota[k] - quota[k] // n * n) if n else 0.0) for k, n in supply.items()]
    quotas = F.broadcast(docs.sparkSession.createDataFrame(rows, "domain string, lang string, source string, whole int, rest double"))

    # Every epoch has an order of its own; only the last, partly used one decides which documents are taken.
    place = F.xxhash64(F.lit(seed), F.col("whole"), F.col("id"))
    bucket = F.pmod(F.shiftright(place, 20), F.lit(BUCKETS)).cast("int")
    ordered = narrow.join(quotas, list(LEVELS)).withColumn("place", place).withColumn("bucket", bucket)
    sums = ordered.groupBy(*LEVELS, "rest", "bucket").agg(F.sum("tokens").alias("tokens"))
    before = Window.partitionBy(*LEVELS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    edge = (
        sums.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
        .select(*LEVELS, F.col("bucket").alias("last"), (F.col("rest") - F.col("before")).alias("left"))
    )
    edge = stored(edge)  # one row per leaf at most
    inside = ordered.join(F.broadcast(edge), list(LEVELS)).where("bucket = last")
    running = Window.partitionBy(*LEVELS).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        inside.withColumn("upto", F.sum("tokens").over(running)).where("upto >= left")
        .groupBy(*LEVELS, "last").agg(F.min("place").alias("end"))
    )
    cut = stored(quotas.join(ends, list(LEVELS), "left").select(*LEVELS, "whole", "last", "end"))
    taken = (bucket < F.col("last")) | ((bucket == F.col("last")) & (place <= F.col("end")))
    copies = F.col("whole") + F.coalesce(taken.cast("int"), F.lit(0))
    kept = held.join(F.broadcast(cut), list(LEVELS)).withColumn("copies", copies).where("copies > 0")
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns], F.struct("domain", "tokens", "copies").alias(mix))


# One source holds about a third of all documents; it is the crawl, the others are curated.
DOMAINS = {"src0": "crawl"}
WEIGHTS = {("crawl",): 0.3, ("other",): 0.7}


def documents_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """``mix_sources`` over the whole ``documents`` table: the chosen documents and their copies, up to two epochs."""
    mixed = mix_sources(read_documents(spark, folder), WEIGHTS, DOMAINS, epochs=2)
    return mixed.select("doc_id", "mix.domain", "lang", "source", "mix.tokens", "mix.copies")
