"""Remove lines that repeat, exactly or within a few edits, a line kept elsewhere.

Equal lines meet by their hash.  Near-equal ones meet by a partition into
segments: cut into one more segment than the edits allowed, a line keeps at
least one segment unchanged, at a place that moves by no more than the edits.
So every line is indexed by its own segments and looks for those that lines of
its length or slightly less would have.  Pairs that meet take a quick test of
smaller pieces, and those that pass are compared edit by edit.

All of it is DataFrame and SQL functions.  Lines are known by a 64-bit hash; only
those that meet another are read again for their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.llm.components import connected_components, small_enough
from estate_analytics.llm.texts import read_documents
from estate_analytics.llm.storage import stored

MAX_EDITS = 2
MIN_CHARS = 30
COMMON_SHARE = 1e-4
PIECES = 16


def _reach(x: str, y: str, i: str, j: str) -> str:
    """SQL for the place in ``x`` up to which it equals ``y`` when read from ``i`` and ``j``, found by halving steps."""
    step = "shiftleft(1, bit)"
    fits = f"{i} + n + {step} <= length({x}) AND {j} + n + {step} <= length({y})"
    same = f"substr({x}, {i} + n + 1, {step}) = substr({y}, {j} + n + 1, {step})"
    bits = f"sequence(length(bin(length({x}))) - 1, 0, -1)"
    return f"aggregate({bits}, 0, (n, bit) -> if({fits} AND {same}, n + {step}, n), n -> {i} + n)"


def within_edits(x: str, y: str, most: int) -> str:
    """SQL for whether strings ``x`` and ``y``, both longer than ``most``, are within ``most`` (at least 1) edits.

    On diagonal d, place i of ``x`` stands against i + d of ``y``.  Edit by edit,
    each diagonal keeps the furthest place that can be reached; the last edit must
    leave equal rests.  So the work grows with the length and not with its square.
    """
    def after(d: str, e: str) -> str:
        # ``r`` has diagonals 1 - e to e - 1: change a character, drop one of x, or take one of y.
        best = f"greatest(get(r, {d} + {e} - 1) + 1, get(r, {d} + {e}) + 1, get(r, {d} + {e} - 2))"
        return f"least({best}, length({x}), length({y}) - ({d}))"

    onward = f"transform(transform(sequence(-e, e), d -> struct(d, {after('d', 'e')} AS i)), p -> {_reach(x, y, 'p.i', '(p.i + p.d)')})"
    apart = f"(length({y}) - length({x}))"
    rests = f"exists(array({after(apart, str(most))}), i -> substr({x}, i + 1) = substr({y}, i + {apart} + 1))"
    edits = f"slice(sequence(1, {most}), 1, {most - 1})"
    return f"(abs{apart} <= {most} AND aggregate({edits}, array({_reach(x, y, '0', '0')}), (r, e) -> {onward}, r -> {rests}))"


def _segment(k: int, length: str, parts: int) -> tuple[str, str]:
    """SQL for the start (from 0) and size of segment ``k`` of a line of some length."""
    return f"({k} * ({length}) div {parts})", f"(({k + 1}) * ({length}) div {parts} - {k} * ({length}) div {parts})"


def _keys(edits: int) -> Column:
    """All index keys of column ``line``: first its own segments, then the places where those of other lines would be.

    Those others are shorter by up to ``edits``, or as long and have moved.
    """
    own, others = [], []
    for k in range(edits + 1):
        for less in range(edits + 1):
            start, size = _segment(k, f"length(line) - {less}", edits + 1)
            # Edits before segment k, and those after it, each bound how far it can have moved.
            for shift in range(max(-k, less - (edits - k)), min(k, less + (edits - k)) + 1):
                (others if less or shift else own).append(f"xxhash64({k}, length(line) - {less}, substr(line, 1 + {start} + {shift}, {size}))")
    return F.expr(f"array({', '.join(own + others)})")


def _blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) == ""


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(F.split(F.col("text").cast("string"), "\n")).alias("line"))
    return lines.where(~_blank(F.col("line"))).withColumn("hash", F.xxhash64("line"))


def _pieces(line: str, slack: int) -> str:
    """SQL for the ``PIECES`` segments of a line, each with ``slack`` more characters on either side."""
    cuts = (_segment(k, f"length({line})", PIECES) for k in range(PIECES))
    return "array(" + ", ".join(f"substr({line}, greatest(1, 1 + {start} - {slack}), {size} + {2 * slack})" for start, size in cuts) + ")"


def similar_lines(lines: DataFrame, common: DataFrame, edits: int) -> DataFrame:
    """(hash, group) of distinct lines that others resemble; ``common`` holds the first document of very frequent ones."""
    once = lines.join(F.broadcast(common), "hash", "left").where("only IS NULL OR only = doc_id")
    index = once.select("hash", F.posexplode(_keys(edits)).alias("at", "key")).select("hash", "key", (F.col("at") <= edits).alias("own"))
    of_key = Window.partitionBy("key")
    shared = index.withColumn("lo", F.min("hash").over(of_key)).withColumn("hi", F.max("hash").over(of_key)).where("lo <> hi")
    shared = stored(shared.select("key", "hash", "own").distinct())
    wanted = stored(shared.select("hash").distinct())
    # Every edit breaks one piece at most; the others lie within ``edits`` of their places in the other line, which is quick to see.
    texts = stored(once.join(small_enough(wanted), "hash").select("hash", "line").distinct().selectExpr(
        "hash", "line", f"{_pieces('line', 0)} AS pieces", f"{_pieces('line', edits)} AS around"
    ))
    intact = " + ".join(f"if(contains(y.around[{k}], x.pieces[{k}]), 1, 0)" for k in range(PIECES))
    alike = f"if({intact} >= {PIECES - edits}, {within_edits('x.line', 'y.line', edits)}, false)"
    # First every line against one of each key, then only pairs that this left in different groups.
    leader = shared.where("own").groupBy("key").agg(F.min("hash").alias("first"))
    stars = shared.join(leader, "key").where("hash <> first").select("hash", "first").distinct()
    x, y = texts.alias("x"), texts.alias("y")
    stars = stars.join(x, F.col("first") == F.col("x.hash")).join(y, stars["hash"] == F.col("y.hash")).where(alike)
    near = stored(stars.selectExpr("x.hash AS a", "y.hash AS b"))
    labels = connected_components(near).withColumnRenamed("node", "hash")
    held = shared.join(texts.join(labels, "hash", "left").withColumn("label", F.coalesce("component", "hash")), "hash")
    x, y = held.where("own").alias("x"), held.alias("y")
    apart = F.expr(f"x.key = y.key AND x.label <> y.label AND (NOT y.own OR x.hash < y.hash) AND ({alike})")
    pairs = stored(x.join(y, apart).selectExpr("x.hash AS a", "y.hash AS b"))
    return connected_components(near.unionByName(pairs)).toDF("hash", "group")


def remove_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, count: str = "n_removed") -> DataFrame:
    """``docs`` without lines that repeat another line, and how many each document lost.

    Equal lines form a group, and so do lines of at least ``min_chars``
    characters that are linked by at most ``edits`` insertions, deletions or
    changes; in shorter ones so few edits make another text.  One stays: in the
    group's smallest doc_id, the first copy of one of its lines.  Blank lines
    always stay.  All columns come back, ``text`` with the remaining lines, and
    the number of lost ones under the name ``count``, which ``docs`` must not have.  A null text stays null; a row without doc_id is left as it is;
    rows that repeat a doc_id lose the same lines.
    """
    lines = _lines(docs.where("doc_id IS NOT NULL"))
    narrow = stored(lines.select("doc_id", "hash"))
    classes = stored(narrow.groupBy("hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"), (F.min("doc_id") != F.max("doc_id")).alias("spread")))
    total = classes.agg(F.sum("n")).first()[0] or 0
    # At most 1 / COMMON_SHARE lines are that frequent; each is indexed from its first document only.
    common = classes.where(F.col("n") >= max(2, COMMON_SHARE * total)).select("hash", F.col("first").alias("only"))
    groups = similar_lines(lines.where(F.length("line") >= min_chars), common, edits)
    near = classes.join(groups, "hash")
    stay = near.groupBy("group").agg(F.min(F.struct("first", "hash")).alias("stay"))
    near = near.join(stay, "group").select("hash", "stay.first", (F.col("hash") == F.col("stay.hash")).alias("stays"))
    # A line loses its copies outside the first document, and all of them if another line of its group stays.
    doomed = classes.where("spread").select("hash", "first", F.lit(True).alias("stays")).join(near, "hash", "left_anti").unionByName(near)
    places = narrow.distinct().join(stored(doomed), "hash").where("NOT stays OR doc_id <> first")
    lost = places.groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set("hash").alias("_lost"))

    before = F.split(F.col("text").cast("string"), "\n")
    # Numbered blank lines stay apart, so distinct() only joins the others.
    kept = F.transform(
        F.array_distinct(F.transform(before, lambda x, i: F.concat(F.when(_blank(x), i.cast("string")).otherwise(""), F.lit("\n"), x))),
        lambda x: F.substring_index(x, "\n", -1),
    )
    kept = F.filter(kept, lambda x: _blank(x) | ~F.coalesce(F.array_contains("_lost", F.xxhash64(x)), F.lit(False)))
    # The document travels as one struct, so its own columns never clash with those of the work.
    held = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("_doc_id"), F.col("text").alias("text"))
    joined = held.join(lost, "_doc_id", "left").withColumn("_kept", F.when(F.col("_doc_id").isNotNull(), kept).otherwise(before))
    columns = [F.array_join("_kept", "\n").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size(before) - F.size("_kept"), F.lit(0)).alias(count))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``remove_repeated_lines`` over the whole ``documents`` table: doc_id, n_removed and the remaining text."""
    return remove_repeated_lines(read_documents(spark, folder)).select("doc_id", "n_removed", "text")
