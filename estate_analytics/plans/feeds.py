"""What the change feeds say about the past: asking prices at a sale, listing versions, conflicting changes.

Each job needs, for a row, the state that earlier changes left behind.  That is
one sorted pass over states and rows together (``extreme_before``), never a join
of every row with every change of its listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.exprs import ppm, ratio, round_half_up, timestamp_lit
from estate_analytics.operators.changes import (
    DEAL_FIELDS,
    LISTING_FEED_FIELDS,
    distinct_changes,
    merge_listing_changes,
)
from estate_analytics.operators.joins import broadcast_if_small
from estate_analytics.operators.lineage import materialize
from estate_analytics.operators.ordering import extreme_before
from estate_analytics.plans.pricing import capture_price_history, price_history_rows
from estate_analytics.sources.schemas import schema_of
from estate_analytics.sources.sinks import append_table, write_table
from estate_analytics.sources.tables import Tables

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"


def asking_price_at_sale(t: Tables, history: DataFrame | None = None) -> DataFrame:
    """Each new sale's price per m² beside the asking price in force at that moment.

    ``history`` is the stored price history, by default the rows that the
    listings feed gives.  The latest row at or before the sale counts, by time
    and then seq, even if its price is NULL; without one the listing's present
    price does.
    """
    history = capture_price_history(t) if history is None else history
    sales = distinct_changes(t.deal_changes).filter(F.col("op") == INSERT).select(
        "seq", F.col("new.object_id").alias("object_id"), F.col("ts").alias("sold_at"), F.col("new.cost").alias("price")
    )
    known = sales.filter(F.col("object_id").isNotNull())
    quote = F.struct(F.col("date_changed").alias("at"), "seq", F.col("new_price").alias("asked"))
    # At equal times a price comes before a sale.
    rows = history.filter(F.col("object_id").isNotNull()).select(
        "object_id", F.col("date_changed").alias("at"), F.lit(0).alias("kind"), "seq", quote.alias("quote"), F.lit(None).cast("double").alias("price"),
    ).unionByName(known.select(
        "object_id", F.col("sold_at").alias("at"), F.lit(1).alias("kind"), "seq", F.lit(None).alias("quote"), "price",
    ))
    placed = extreme_before(rows, "object_id", ["at", "kind", "seq"], "quote", "last").filter("kind = 1").select(
        "seq", "object_id", F.col("at").alias("sold_at"), "price", "last"
    )
    listings = t.listings.select(F.col("id").alias("object_id"), ppm().alias("current"), "square")
    joined = placed.join(listings, "object_id", "left").select(
        "seq", "object_id", "sold_at", ratio("price", "square").alias("paid"),
        F.when(F.col("last").isNotNull(), F.col("last.asked")).otherwise(F.col("current")).alias("asked"),
    )
    nothing = F.lit(None).cast("double")
    unknown = sales.filter(F.col("object_id").isNull()).select(
        "seq", "object_id", "sold_at", nothing.alias("paid"), nothing.alias("asked")
    )
    return joined.unionByName(unknown).withColumn(
        "diff_percent", round_half_up((ratio("paid", "asked") - 1) * 100, 2)
    )


ASKING_PRICE_AT_SALE_SQL = """
WITH s AS (SELECT DISTINCT seq, new.object_id AS object_id, ts AS sold_at, new.cost AS cost FROM deal_changes WHERE op = 'INSERT'),
h AS (SELECT DISTINCT seq, new.id AS object_id, new.cost / NULLIF(new.square, 0) AS price, ts FROM listing_changes
      WHERE op IN ('INSERT', 'UPDATE')),
j AS (SELECT s.*, h.seq AS quoted, h.price,
        row_number() OVER (PARTITION BY s.seq ORDER BY h.ts DESC NULLS LAST, h.seq DESC) AS n
      FROM s LEFT JOIN h ON h.object_id = s.object_id AND h.ts <= s.sold_at),
p AS (SELECT j.seq, j.object_id, j.sold_at, j.cost / NULLIF(l.square, 0) AS paid,
        CASE WHEN quoted IS NULL THEN l.cost / NULLIF(l.square, 0) ELSE price END AS asked
      FROM j LEFT JOIN listings l ON l.id = j.object_id WHERE n = 1)
SELECT *, round(((paid / NULLIF(asked, 0) - 1) * 100)::DECIMAL(38,10), 2)::DOUBLE AS diff_percent FROM p
"""


def asking_price_at_sale_to(t: Tables, history_path: str) -> DataFrame:
    """Append the feed's prices to the price history at ``history_path`` and compare the sales with what is stored there."""
    append_table(capture_price_history(t), history_path)
    # A feed that is taken in again repeats its rows.
    stored = t.spark.read.schema(schema_of("price_history")).parquet(history_path).distinct()
    return asking_price_at_sale(t, stored)


# -- versions -----------------------------------------------------------------


def listing_versions(t: Tables) -> DataFrame:
    """Every state of each listing with the period in which it held (``valid_to`` exclusive).

    At any moment the change with the highest seq so far decides.  So a change
    holds until the earliest time of any with a higher seq, and never if that is
    not after its own.
    """
    changes, op = distinct_changes(t.listing_changes), F.col("op")
    image = lambda name: [F.col(f"{name}.{c}").alias(c) for c in ("id", *LISTING_FEED_FIELDS)]
    common = ["seq", "ts", (op != DELETE).alias("there")]
    events = changes.filter(op.isin(INSERT, UPDATE)).select(*common, *image("new")).unionByName(
        changes.filter(op == DELETE).select(*common, *image("old"))
    ).filter(F.col("id").isNotNull()).withColumn("back", -F.col("seq"))
    held = extreme_before(events, "id", ["back"], "ts", "valid_to", largest=False).filter(
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("ts"))
    )
    others = [c for c in t.listings.columns if c != "id" and c not in LISTING_FEED_FIELDS]
    changed = held.filter("there").select("id", F.col("ts").alias("valid_from"), "valid_to", *LISTING_FEED_FIELDS).join(
        t.listings.select("id", *others), "id", "left"
    )
    first = events.groupBy("id").agg(F.min("ts").alias("valid_to"))
    before = t.listings.join(first, "id", "left").withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    columns = ["id", "valid_from", "valid_to", *[c for c in t.listings.columns if c != "id"]]
    return before.select(*columns).unionByName(changed.select(*columns))


LISTING_VERSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_changes),
e AS (SELECT seq, ts, op <> 'DELETE' AS there, CASE WHEN op = 'DELETE' THEN old ELSE new END AS r FROM c),
k AS (SELECT a.seq, a.ts, a.there, a.r, min(b.ts) AS until
      FROM e a LEFT JOIN e b ON b.r.id = a.r.id AND b.seq > a.seq
      WHERE a.r.id IS NOT NULL GROUP BY ALL HAVING until IS NULL OR until > a.ts)
SELECT k.r.id AS id, k.ts AS valid_from, k.until AS valid_to, k.r.district_id AS district_id, l.address, l.floor, l.rooms,
  k.r.type_id AS type_id, k.r.status AS status, k.r.cost AS cost, l.description, l.material_id, k.r.square AS square,
  l.list_date, k.r.cost_per_m2 AS cost_per_m2
FROM k LEFT JOIN listings l ON l.id = k.r.id WHERE k.there
UNION ALL
SELECT l.id, NULL, (SELECT min(ts) FROM e WHERE e.r.id = l.id), l.* EXCLUDE (id) FROM listings l
"""


def listings_at(versions: DataFrame, moment: str) -> DataFrame:
    """The listings as they stood at ``moment``, from stored versions."""
    at = timestamp_lit(moment)
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.filter(valid).drop("valid_from", "valid_to")


def listing_versions_to(t: Tables, versions_path: str, moment: str | None = None, listings_path: str | None = None) -> DataFrame:
    """Store the versions; with ``moment``, also the listings of that moment, rebuilt from what is stored."""
    write_table(listing_versions(t), versions_path)
    versions = t.spark.read.parquet(versions_path)
    if moment is not None:
        write_table(listings_at(versions, moment), listings_path)
    return versions


# -- intake of listing changes ------------------------------------------------


def judged_listing_changes(t: Tables) -> DataFrame:
    """The distinct changes with the price to store in ``new.cost``, and the first ``violation`` of each.

    Lookup ids are a few literals.  Only the ids that the feed deletes are looked
    for in ratings, deals and rooms, so those tables aren't shuffled while the
    deletes are few.
    """
    changes, op = distinct_changes(t.listing_changes), F.col("op")
    price = F.col("new.square") * F.col("new.cost_per_m2")
    changes = changes.withColumn("new", F.when(F.col("new").isNotNull(), F.col("new").withField("cost", price)))
    deleted = changes.filter((op == DELETE) & F.col("old.id").isNotNull()).select(F.col("old.id").alias("object_id")).distinct()
    deleted = broadcast_if_small(deleted)
    used = None
    for name in ("ratings", "deals", "rooms"):
        refs = t.table(name).select("object_id").join(deleted, "object_id", "left_semi").distinct()
        used = refs if used is None else used.unionByName(refs)
    used = broadcast_if_small(used.distinct()).withColumn("_used", F.lit(True))
    unknown = lambda column, lookup: op.isin(INSERT, UPDATE) & ~F.col(column).isin([i for i, _ in t.lookup_rows(lookup)])
    violation = (
        F.when(unknown("new.district_id", "districts"), F.lit("unknown_district"))
        .when(unknown("new.type_id", "property_types"), F.lit("unknown_type"))
        .when(F.col("_used"), F.lit("in_use"))
    )
    gone = changes.filter(op == DELETE).withColumn("object_id", F.col("old.id")).join(used, "object_id", "left")
    put = changes.filter(op != DELETE).withColumn("object_id", F.col("new.id")).withColumn("_used", F.lit(None).cast("boolean"))
    return gone.unionByName(put).withColumn("violation", violation).drop("_used")


def _listing_verdicts(judged: DataFrame) -> DataFrame:
    return judged.select(
        "seq", "op", "object_id", F.col("violation").isNull().alias("accepted"), "violation",
        F.when(F.col("op") != DELETE, F.col("new.cost")).alias("cost"),
    )


def listing_intake(t: Tables) -> DataFrame:
    """A verdict on every distinct change to the listings, with the price derived from area and price per m²."""
    return _listing_verdicts(judged_listing_changes(t))


LISTING_INTAKE_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_changes),
u AS (SELECT object_id FROM ratings UNION SELECT object_id FROM deals UNION SELECT object_id FROM rooms),
v AS (
  SELECT seq, op, CASE WHEN op = 'DELETE' THEN old.id ELSE new.id END AS object_id,
    CASE WHEN op <> 'DELETE' AND new.district_id NOT IN (SELECT id FROM districts) THEN 'unknown_district'
         WHEN op <> 'DELETE' AND new.type_id NOT IN (SELECT id FROM property_types) THEN 'unknown_type'
         WHEN op = 'DELETE' AND EXISTS (SELECT 1 FROM u WHERE u.object_id = old.id) THEN 'in_use' END AS violation,
    CASE WHEN op <> 'DELETE' THEN new.square * new.cost_per_m2 END AS cost
  FROM c)
SELECT seq, op, object_id, violation IS NULL AS accepted, violation, cost FROM v
"""


def listing_intake_to(t: Tables, out_dir: str) -> DataFrame:
    """Take in the listings feed; returns the verdicts.

    Writes ``listings`` (the snapshot with the accepted changes), ``quarantine``
    (the rejected ones with their violation) and ``verdicts`` under ``out_dir``,
    and appends a row per accepted INSERT or UPDATE to ``price_history``.
    """
    judged = materialize(judged_listing_changes(t))
    accepted = judged.filter("violation IS NULL").drop("violation", "object_id")
    write_table(judged.filter("violation IS NOT NULL").drop("object_id"), f"{out_dir}/quarantine")
    write_table(merge_listing_changes(t.listings, accepted), f"{out_dir}/listings")
    append_table(price_history_rows(accepted), f"{out_dir}/price_history")
    write_table(_listing_verdicts(judged), f"{out_dir}/verdicts")
    return t.spark.read.parquet(f"{out_dir}/verdicts")


# -- changes that don't fit ---------------------------------------------------


def _conflicts(name: str, snapshot: DataFrame, feed: DataFrame, fields: list[str], moves: bool) -> DataFrame:
    """Changes of ``feed`` that don't fit the state which the snapshot and all earlier changes give their row.

    ``moves``: an UPDATE takes its row away from the old id, as for sales.
    """
    op, none = F.col("op"), F.lit(None).cast("long")
    rows = distinct_changes(feed).withColumn("row_id", F.when(op == INSERT, F.col("new.id")).otherwise(F.col("old.id")))
    incomplete = F.col("row_id").isNull() | ((op == UPDATE) & F.col("new.id").isNull())
    whole = rows.filter(~incomplete)
    values = lambda image: F.struct(*[F.col(f"{image}.{c}" if image else c).alias(c) for c in fields])
    nothing = F.lit(None).cast(f"struct<{','.join(f'{c}:{snapshot.schema[c].dataType.simpleString()}' for c in fields)}>")

    def events(source: DataFrame, key: Column, seq: Column, there: bool, row: Column) -> DataFrame:
        """A row's state from ``seq`` on; of one change, putting a row counts after taking it away."""
        state = F.struct(seq.alias("seq"), F.lit(there).alias("there"), row.alias("row"))
        return source.select(key.alias("id"), seq.alias("seq"), F.lit(1).alias("kind"), F.lit(there).alias("there"), state.alias("state"), F.lit(None).cast("string").alias("op"), nothing.alias("old"))

    first, seq = F.lit(-(2**63)).cast("long"), F.col("seq")
    taken = whole.filter(op.isin(UPDATE, DELETE) if moves else op == DELETE)
    states = (
        events(snapshot, F.col("id"), first, True, values(""))
        .unionByName(events(whole.filter(op != DELETE), F.col("new.id"), seq, True, values("new")))
        .unionByName(events(taken, F.col("old.id"), seq, False, nothing))
    )
    asked = whole.select(
        F.col("row_id").alias("id"), "seq", F.lit(0).alias("kind"), F.lit(False).alias("there"),
        F.lit(None).alias("state"), "op", F.when(op != INSERT, values("old")).alias("old"),
    )
    found = extreme_before(states.unionByName(asked), "id", ["seq", "kind", "there"], "state", "last").filter("kind = 0")
    there = F.coalesce(F.col("last.there"), F.lit(False))
    problem = (
        F.when((op == INSERT) & there, F.lit("exists"))
        .when((op != INSERT) & ~there, F.lit("missing"))
        .when((op != INSERT) & ~F.col("old").eqNullSafe(F.col("last.row")), F.lit("stale"))
    )
    out = [F.lit(name).alias("table_name"), "seq", "op", F.col("id").alias("row_id"), "problem"]
    broken = rows.filter(incomplete).withColumns({"id": F.coalesce("row_id", none), "problem": F.lit("incomplete")})
    return found.withColumn("problem", problem).filter("problem IS NOT NULL").select(*out).unionByName(broken.select(*out))


def feed_conflicts(t: Tables) -> DataFrame:
    """Changes that don't fit their table as all earlier changes leave it: (table_name, seq, op, row_id, problem).

    ``incomplete`` changes name no row and alter nothing; ``exists`` is an INSERT
    of a row that is there, ``missing`` a change to one that isn't, and ``stale``
    one whose old image differs from the row.
    """
    deals = _conflicts("deals", t.unique_deals(), t.deal_changes, DEAL_FIELDS[1:], moves=True)
    return deals.unionByName(_conflicts("listings", t.listings, t.listing_changes, LISTING_FEED_FIELDS, moves=False))


def _conflicts_sql(table: str, fields: list[str], moves: bool) -> str:
    row = lambda image: "{" + ", ".join(f"'{c}': {image}{c}" for c in fields) + "}"
    return f"""
SELECT '{table}' AS table_name, seq, op, row_id, problem FROM (
  WITH c AS (
    SELECT *, op = 'UPDATE' AND new.id IS NULL OR row_id IS NULL AS incomplete
    FROM (SELECT DISTINCT *, CASE WHEN op = 'INSERT' THEN new.id ELSE old.id END AS row_id FROM {table[:-1]}_changes)),
  e AS (
    SELECT DISTINCT id, -1 AS seq, 1 AS there, {row("")} AS r FROM {table}
    UNION ALL SELECT new.id, seq, 1, {row("new.")} FROM c WHERE NOT incomplete AND op <> 'DELETE'
    UNION ALL SELECT old.id, seq, 0, NULL FROM c WHERE NOT incomplete AND op IN ('DELETE'{", 'UPDATE'" if moves else ""})),
  j AS (
    SELECT c.*, e.there, e.r, row_number() OVER (PARTITION BY c.seq ORDER BY e.seq DESC NULLS LAST, e.there DESC) AS n
    FROM c LEFT JOIN e ON e.id = c.row_id AND e.seq < c.seq)
  SELECT seq, op, row_id,
    CASE WHEN incomplete THEN 'incomplete' WHEN op = 'INSERT' THEN CASE WHEN there = 1 THEN 'exists' END
         WHEN coalesce(there, 0) = 0 THEN 'missing' WHEN {row("old.")} IS DISTINCT FROM r THEN 'stale' END AS problem
  FROM j WHERE n = 1)
WHERE problem IS NOT NULL"""


FEED_CONFLICTS_SQL = _conflicts_sql("deals", DEAL_FIELDS[1:], True) + "\nUNION ALL" + _conflicts_sql("listings", LISTING_FEED_FIELDS, False)
