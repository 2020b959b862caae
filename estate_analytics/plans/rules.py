"""Data-quality and change-intake rules.

Where a rule would abort an insert, these functions return the offending
rows (with their reason) so that a pipeline can quarantine them and load the
rest.  A NULL condition passes, as an unknown condition does not fire.

Checks against listings and ratings never join the raw ratings: ratings
are first reduced to the distinct ids of low-rated listings, so a listing
with a huge number of ratings is one row on the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.functions.exprs import join_names, join_text, ratio, struct_complete
from estate_analytics.operators.changes import (
    DEAL_FIELDS,
    audit_rows,
    distinct_changes,
    status_from_changes,
)
from estate_analytics.operators.joins import broadcast_within, join_spread
from estate_analytics.operators.lineage import materialize
from estate_analytics.operators.ordering import running_sum_before
from estate_analytics.sources.sinks import append_table, write_table
from estate_analytics.sources.tables import Tables

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"


class RuleViolation(ValueError):
    """Raised by a check run with ``strict=True`` when some row breaks the rule."""


def enforce(rejected: DataFrame, strict: bool, rule: str) -> DataFrame:
    """Return the rejected rows, or with ``strict`` raise if there is at least one.

    The test reads at most one row, so a strict check stops at the first offender.
    """
    if strict:
        first = rejected.limit(1).collect()
        if first:
            raise RuleViolation(f"{rule}: rejected row {first[0].asDict()}")
    return rejected


def _incoming_sales(t: Tables, ops: tuple[str, ...]) -> DataFrame:
    return distinct_changes(t.deal_changes).filter(F.col("op").isin(*ops))


def _asking_prices(t: Tables) -> DataFrame:
    return t.listings.select(
        F.col("id").alias("object_id"),
        F.col("status").alias("listing_status"),
        # The agency rule holds the asking price at single precision.
        F.col("cost").cast("float").cast("double").alias("asking"),
    )


def low_rated_listings(ratings: DataFrame, below: float = 2) -> DataFrame:
    """Distinct object ids having at least one rating below ``below``."""
    return ratings.filter(F.col("rate") < below).select("object_id").distinct()


def price_deviation_alerts(t: Tables, low: float = 0.8, high: float = 1.2) -> DataFrame:
    """Incoming sales priced outside [low, high] × the asking price; warnings only."""
    changes = _incoming_sales(t, (INSERT, UPDATE)).select(
        "seq", F.col("new.id").alias("deal_id"), F.col("new.object_id").alias("object_id"),
        F.col("new.cost").alias("price"),
    )
    r = ratio("price", "asking")
    return (
        changes.join(_asking_prices(t), "object_id")
        .select("seq", "deal_id", "object_id", r.alias("ratio"))
        .filter((F.col("ratio") < low) | (F.col("ratio") > high))
    )


PRICE_DEVIATION_ALERTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM deal_changes WHERE op IN ('INSERT', 'UPDATE')),
j AS (
  SELECT c.seq, c.new.id AS deal_id, c.new.object_id AS object_id,
         c.new.cost / NULLIF(CAST(CAST(l.cost AS FLOAT) AS DOUBLE), 0) AS ratio
  FROM c JOIN listings l ON l.id = c.new.object_id)
SELECT * FROM j WHERE ratio < 0.8 OR ratio > 1.2
"""


def check_sale_status(t: Tables, strict: bool = False) -> DataFrame:
    """Incoming sales of listings whose status flag is TRUE (the flag means "on sale"), rejected.

    The agency rule tests the flag this way round; a missing listing or a NULL
    flag passes.
    """
    changes = _incoming_sales(t, (INSERT, UPDATE)).select(
        "seq", F.col("new.id").alias("deal_id"), F.col("new.object_id").alias("object_id")
    )
    on_sale = t.listings.filter(F.col("status")).select(F.col("id").alias("object_id"))
    rejected = changes.join(on_sale, "object_id", "left_semi").select("seq", "deal_id", "object_id")
    return enforce(rejected, strict, "check_sale_status")


CHECK_SALE_STATUS_SQL = """
SELECT DISTINCT c.seq, c.new.id AS deal_id, c.new.object_id AS object_id
FROM deal_changes c JOIN listings l ON l.id = c.new.object_id
WHERE c.op IN ('INSERT', 'UPDATE') AND l.status = TRUE
"""


def check_already_sold(t: Tables, strict: bool = False) -> DataFrame:
    """Incoming sales (INSERT or UPDATE) of listings that already have another sale.

    Deals are first reduced per listing to their number of distinct ids and
    smallest id, so a listing sold many times is one row on the join.
    """
    changes = _incoming_sales(t, (INSERT, UPDATE)).select(
        "seq", F.col("new.id").alias("deal_id"), F.col("new.object_id").alias("object_id")
    )
    sold = t.deals.filter(F.col("id").isNotNull()).groupBy("object_id").agg(
        F.count_distinct("id").alias("n"), F.min("id").alias("first_id")
    )
    other = (F.col("n") > 1) | (F.col("first_id") != F.col("deal_id"))
    rejected = changes.join(sold, "object_id").filter(other).select("seq", "deal_id", "object_id")
    return enforce(rejected, strict, "check_already_sold")


CHECK_ALREADY_SOLD_SQL = """
WITH c AS (SELECT DISTINCT seq, new.id AS deal_id, new.object_id AS object_id
           FROM deal_changes WHERE op IN ('INSERT', 'UPDATE'))
SELECT c.seq, c.deal_id, c.object_id FROM c
WHERE EXISTS (SELECT 1 FROM deals d WHERE d.object_id = c.object_id
              AND (c.deal_id IS NULL OR d.id <> c.deal_id))
"""


def check_low_rated(t: Tables, below: float = 2, strict: bool = False) -> DataFrame:
    """New sales (INSERTs) of listings with any rating below ``below``, rejected."""
    changes = _incoming_sales(t, (INSERT,)).select(
        "seq", F.col("new.id").alias("deal_id"), F.col("new.object_id").alias("object_id")
    )
    rejected = changes.join(low_rated_listings(t.ratings, below), "object_id", "left_semi").select(
        "seq", "deal_id", "object_id"
    )
    return enforce(rejected, strict, "check_low_rated")


CHECK_LOW_RATED_SQL = """
SELECT DISTINCT c.seq, c.new.id AS deal_id, c.new.object_id AS object_id
FROM deal_changes c
WHERE c.op = 'INSERT' AND c.new.object_id IN (SELECT object_id FROM ratings WHERE rate < 2)
"""


def check_room_area(
    t: Tables, new_rooms: DataFrame | None = None, existing: DataFrame | None = None
) -> DataFrame:
    """Verdict per incoming room row: does it, with the listing's rooms so far, exceed the area?

    By default the submitted rooms (``new_rooms``, one per seq) are judged against
    the stored ones; other incoming rows carry an ``arrival`` order column and
    start from the rooms in ``existing``.  The excess is new area + existing rooms (including
    earlier rows of the batch, accepted or not) − listing area, summed as exact
    decimals; a positive excess rejects the row and ``area_left`` is its negation.
    A listing without earlier rooms has 0 m² of them.  When the room or the
    listing has no area, or the listing does not exist, the excess is unknown
    and the row passes.  The sum of
    earlier rows is a skew-safe running sum, so a listing with a huge number
    of rooms rows is spread over several tasks.
    """
    if new_rooms is None:
        new_rooms, existing = t.new_rooms.distinct().withColumnRenamed("seq", "arrival"), t.rooms
    exact = "decimal(38,10)"
    keyed = new_rooms.filter(F.col("object_id").isNotNull()).withColumn(
        "_sq", F.col("square").cast(exact)
    )
    if existing is not None:
        before_batch = existing.groupBy("object_id").agg(
            F.sum(F.col("square").cast(exact)).alias("stored")
        )
        keyed = keyed.join(before_batch, "object_id", "left")
    else:
        keyed = keyed.withColumn("stored", F.lit(None).cast(exact))
    keyed = running_sum_before(keyed, "object_id", "arrival", "_sq", name="prior")
    prior = F.col("prior")
    zero = F.lit(0).cast(exact)
    with_prior = keyed.withColumn(
        "existing",
        F.coalesce("stored", zero) + F.coalesce(prior, zero),
    )
    areas = t.listings.select(
        F.col("id").alias("object_id"), F.col("square").cast(exact).alias("listing_area")
    )
    excess = (F.col("_sq") + F.col("existing") - F.col("listing_area")).cast("double")
    checked = with_prior.join(areas, "object_id", "left").select(
        "arrival", "object_id", "room_type_id", "square", excess.alias("excess")
    )
    unkeyed = new_rooms.filter(F.col("object_id").isNull()).select(
        "arrival", "object_id", "room_type_id", "square", F.lit(None).cast("double").alias("excess"),
    )
    return checked.unionByName(unkeyed).select(
        "arrival",
        "object_id",
        "room_type_id",
        "square",
        (-F.col("excess")).alias("area_left"),
        (~F.coalesce(F.col("excess") > 0, F.lit(False))).alias("accepted"),
    )


def derive_cost(t: Tables) -> DataFrame:
    """Each listing's asking price recomputed as square × cost_per_m2."""
    return t.listings.select("id", (F.col("square") * F.col("cost_per_m2")).alias("cost"))


DERIVE_COST_SQL = "SELECT id, square * cost_per_m2 AS cost FROM listings"

# A passport is four characters, a space and six characters.
PASSPORT_MASK = "____ ______"


def check_passports(t: Tables, strict: bool = False) -> DataFrame:
    """Realtors whose passport does not have the mask's form; NULL passes."""
    bad = ~F.col("passport").like(PASSPORT_MASK)
    return enforce(t.realtors.filter(bad).select("id", "passport"), strict, "check_passports")


CHECK_PASSPORTS_SQL = """
SELECT id, passport FROM realtors WHERE passport NOT LIKE '____ ______'
"""


def phone_display(c: Column) -> Column:
    """'+7 (999) 222 33 11 ' from '79992223311', by fixed character positions."""
    return join_text(
        F.lit("+"), F.substring(c, 1, 1), F.lit(" ("), F.substring(c, 2, 3), F.lit(") "),
        F.substring(c, 5, 3), F.lit(" "), F.substring(c, 8, 2), F.lit(" "),
        F.substring(c, 10, 2), F.lit(" "),
    )


def format_phones(t: Tables) -> DataFrame:
    """Every realtor's contacts rewritten into the display form, even if already formatted."""
    return t.realtors.select("id", phone_display(F.col("contacts")).alias("contacts"))


FORMAT_PHONES_SQL = """
SELECT id, '+' || coalesce(substr(contacts, 1, 1), '') || ' (' || coalesce(substr(contacts, 2, 3), '')
  || ') ' || coalesce(substr(contacts, 5, 3), '') || ' ' || coalesce(substr(contacts, 8, 2), '')
  || ' ' || coalesce(substr(contacts, 10, 2), '') || ' ' AS contacts
FROM realtors
"""


def check_rating_range(
    t: Tables, low: float = 0, high: float = 5, strict: bool = False
) -> DataFrame:
    """Ratings outside [low, high]; NULL passes."""
    r = F.col("rate")
    rejected = t.ratings.filter((r < low) | (r > high)).select("id", "rate")
    return enforce(rejected, strict, "check_rating_range")


CHECK_RATING_RANGE_SQL = "SELECT id, rate FROM ratings WHERE rate < 0 OR rate > 5"

# Three capitalised Cyrillic words separated by single spaces, nothing around them.
FULL_NAME_PATTERN = r"^[А-ЯЁ][а-яё]+ [А-ЯЁ][а-яё]+ [А-ЯЁ][а-яё]+\z"


def check_full_names(t: Tables, strict: bool = False) -> DataFrame:
    """Realtors whose space-joined full name is not three capitalised Cyrillic words."""
    full = join_names("s_name", "f_name", "t_name")
    rejected = t.realtors.select("id", full.alias("full_name")).filter(
        ~F.col("full_name").rlike(FULL_NAME_PATTERN)
    )
    return enforce(rejected, strict, "check_full_names")


CHECK_FULL_NAMES_SQL = """
SELECT id, concat_ws(' ', s_name, f_name, t_name) AS full_name FROM realtors
WHERE NOT regexp_full_match(concat_ws(' ', s_name, f_name, t_name),
                            '[А-ЯЁ][а-яё]+ [А-ЯЁ][а-яё]+ [А-ЯЁ][а-яё]+')
"""


# ---------------------------------------------------------------------------
# Intake of sales changes: verdicts, then the updates driven by accepted ones.
# ---------------------------------------------------------------------------

DEAL_VALUE_FIELDS = DEAL_FIELDS


VERDICT = ["seq", "op", "accepted", "violation", "price_warning"]


def judged_sales(
    changes: DataFrame, listings: DataFrame, low_rated: DataFrame,
    low: float = 0.8, high: float = 1.2,
) -> DataFrame:
    """Deduplicated changes, each with its verdict: accepted, first violation, price warning."""
    op = F.col("op")
    puts = op.isin(INSERT, UPDATE)
    asking = listings.select(
        F.col("id").alias("_obj"),
        F.col("status").alias("_status"),
        F.col("cost").cast("float").cast("double").alias("_asking"),
    )
    flagged = low_rated.select(F.col("object_id").alias("_obj"), F.lit(True).alias("_low"))
    # Only INSERTs and UPDATEs look up their listing; DELETEs stay out of the
    # joins, so their (NULL) keys never pile up in one shuffle partition.
    keyed = changes.filter(puts).withColumn("_obj", F.col("new.object_id"))
    looked_up = keyed.join(asking, "_obj", "left").join(flagged, "_obj", "left")
    others = changes.filter(~puts | op.isNull()).select(
        "*",
        F.lit(None).cast("long").alias("_obj"),
        F.lit(None).cast("boolean").alias("_status"),
        F.lit(None).cast("double").alias("_asking"),
        F.lit(None).cast("boolean").alias("_low"),
    )
    joined = looked_up.unionByName(others)
    incomplete = F.when(puts, ~struct_complete("new", DEAL_VALUE_FIELDS)).otherwise(
        ~struct_complete("old", DEAL_VALUE_FIELDS)
    )
    violation = (
        F.when(incomplete, F.lit("incomplete"))
        .when(puts & F.coalesce(F.col("_status"), F.lit(False)), F.lit("object_on_sale"))
        .when((op == INSERT) & F.coalesce(F.col("_low"), F.lit(False)), F.lit("low_rated"))
    )
    r = ratio(F.col("new.cost"), F.col("_asking"))
    warning = F.when(puts & r.isNotNull(), (r < low) | (r > high))
    return joined.select(
        *changes.columns, violation.isNull().alias("accepted"), violation.alias("violation"),
        warning.alias("price_warning"),
    )


def sale_verdicts(changes: DataFrame, listings: DataFrame, low_rated: DataFrame, low: float = 0.8, high: float = 1.2) -> DataFrame:
    """The verdicts of ``judged_sales`` alone."""
    return judged_sales(changes, listings, low_rated, low, high).select(*VERDICT)


def deal_intake(t: Tables) -> DataFrame:
    """Verdict for every distinct sales change, checked against the tables as given."""
    return sale_verdicts(
        distinct_changes(t.deal_changes), t.listings, low_rated_listings(t.ratings)
    )


_COMPLETE_NEW = (
    "(c.new IS NOT NULL AND c.new.id IS NOT NULL AND c.new.object_id IS NOT NULL AND "
    "c.new.sale_date IS NOT NULL AND c.new.realtor_id IS NOT NULL AND c.new.cost IS NOT NULL)"
)
_COMPLETE_OLD = _COMPLETE_NEW.replace("c.new", "c.old")

DEAL_INTAKE_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM deal_changes),
low AS (SELECT DISTINCT object_id FROM ratings WHERE rate < 2),
j AS (
  SELECT c.seq, c.op,
    CASE WHEN c.op IN ('INSERT', 'UPDATE') THEN NOT {_COMPLETE_NEW} ELSE NOT {_COMPLETE_OLD} END
      AS incomplete,
    c.op IN ('INSERT', 'UPDATE') AND coalesce(l.status, FALSE) AS on_sale,
    c.op = 'INSERT' AND low.object_id IS NOT NULL AS low_rated,
    CASE WHEN c.op IN ('INSERT', 'UPDATE') THEN
      c.new.cost / NULLIF(CAST(CAST(l.cost AS FLOAT) AS DOUBLE), 0) END AS ratio
  FROM c
  LEFT JOIN listings l ON l.id = CASE WHEN c.op IN ('INSERT', 'UPDATE') THEN c.new.object_id END
  LEFT JOIN low ON low.object_id = CASE WHEN c.op IN ('INSERT', 'UPDATE') THEN c.new.object_id END),
v AS (
  SELECT *, CASE WHEN incomplete THEN 'incomplete' WHEN on_sale THEN 'object_on_sale'
                 WHEN low_rated THEN 'low_rated' END AS violation
  FROM j)
SELECT seq, op, violation IS NULL AS accepted, violation,
  CASE WHEN ratio IS NOT NULL THEN ratio < 0.8 OR ratio > 1.2 END AS price_warning
FROM v
"""


def bonus_deltas(changes: DataFrame, rate: float = 0.05, net_updates: bool = False) -> DataFrame:
    """Per deduplicated change: the realtor, the signed bonus delta, its kind and completeness.

    With ``net_updates`` an UPDATE also gives a debit of the old amount from
    the old realtor (needing both row images complete), so that the balance
    follows the sale's current price.
    """
    op = F.col("op")
    puts = op.isin(INSERT, UPDATE)
    if net_updates:
        reversal = changes.filter(op == UPDATE).select(
            "seq",
            "op",
            F.col("old.realtor_id").alias("realtor_id"),
            (-F.lit(rate) * F.col("old.cost")).alias("delta"),
            (struct_complete("old", DEAL_VALUE_FIELDS) & struct_complete("new", DEAL_VALUE_FIELDS))
            .alias("complete"),
            F.lit(False).alias("credit"),
        )
        return bonus_deltas(changes, rate).unionByName(reversal)
    return changes.select(
        "seq",
        "op",
        F.when(puts, F.col("new.realtor_id")).otherwise(F.col("old.realtor_id")).alias("realtor_id"),
        F.when(puts, F.lit(rate) * F.col("new.cost"))
        .otherwise(-F.lit(rate) * F.col("old.cost")).alias("delta"),
        F.when(puts, struct_complete("new", DEAL_VALUE_FIELDS))
        .otherwise(struct_complete("old", DEAL_VALUE_FIELDS)).alias("complete"),
        puts.alias("credit"),
    )


def settle_bonuses(moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(balances, refused debits) of complete moves (seq, op, realtor_id, delta, credit).

    A debit counts if it comes after the realtor's first credit.  Credits of a
    realtor may be summed beforehand under their smallest seq.
    """
    credits, debits = moves.filter("credit"), moves.filter("NOT credit")
    first = credits.groupBy("realtor_id").agg(F.min("seq").alias("first_seq"))
    debits = join_spread(debits, first, "realtor_id", "seq").withColumn(
        "counts", F.coalesce(F.col("seq") > F.col("first_seq"), F.lit(False))
    )
    counted = credits.select("realtor_id", "delta").unionByName(
        debits.filter("counts").select("realtor_id", "delta")
    )
    balances = counted.groupBy("realtor_id").agg(F.sum("delta").alias("bonus"))
    return balances, debits.filter("NOT counts").select("seq", "op")


def bonus_ledger(
    changes: DataFrame, existing: DataFrame | None = None, rate: float = 0.05,
    net_updates: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(bonus balances, rejected changes) after a sales change feed, which may hold copies.

    INSERT and UPDATE credit rate × new.cost to new.realtor_id (an UPDATE
    does not reverse the old amount); DELETE debits rate × old.cost from
    old.realtor_id.  A change whose row image has a NULL field is rejected
    as incomplete.  A DELETE is rejected when no earlier accepted change
    created the realtor's bonus row; rows in ``existing`` count as created
    before the feed.
    """
    d = bonus_deltas(changes, rate, net_updates).distinct()
    moves = d.filter("complete").drop("complete")
    if existing is not None:
        moves = moves.unionByName(existing.select(
            F.lit(-(2**63)).cast("long").alias("seq"), F.lit(None).cast("string").alias("op"),
            "realtor_id", F.col("bonus").alias("delta"), F.lit(True).alias("credit"),
        ))
    balances, refused = settle_bonuses(moves)
    incomplete = d.filter("NOT complete").select("seq", "op", F.lit("incomplete").alias("reason"))
    return balances, incomplete.unionByName(refused.withColumn("reason", F.lit("no_bonus_row")))


def accrue_bonuses(t: Tables, rate: float = 0.05) -> DataFrame:
    """Realtor bonus balances built from the sales change feed, starting with no rows."""
    balances, _ = bonus_ledger(t.deal_changes, rate=rate)
    return balances


ACCRUE_BONUSES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM deal_changes),
k AS (
  SELECT c.seq, c.op IN ('INSERT', 'UPDATE') AS credit,
    CASE WHEN c.op IN ('INSERT', 'UPDATE') THEN c.new.realtor_id ELSE c.old.realtor_id END AS rid,
    CASE WHEN c.op IN ('INSERT', 'UPDATE') THEN 0.05 * c.new.cost ELSE -0.05 * c.old.cost END AS delta,
    CASE WHEN c.op IN ('INSERT', 'UPDATE') THEN {_COMPLETE_NEW} ELSE {_COMPLETE_OLD} END AS complete
  FROM c),
f AS (SELECT rid, min(seq) AS first_seq FROM k WHERE complete AND credit GROUP BY rid)
SELECT k.rid AS realtor_id, sum(k.delta) AS bonus
FROM k JOIN f ON f.rid = k.rid
WHERE k.complete AND (k.credit OR k.seq > f.first_seq)
GROUP BY k.rid
"""


def accrue_bonuses_net(t: Tables, rate: float = 0.05) -> DataFrame:
    """Bonus balances where an UPDATE also reverses the old amount from the old realtor.

    The reversal is a debit like a DELETE's: it needs the old realtor to have
    a bonus row from an earlier accepted change.
    """
    balances, _ = bonus_ledger(t.deal_changes, rate=rate, net_updates=True)
    return balances


ACCRUE_BONUSES_NET_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM deal_changes),
k AS (
  SELECT c.seq, c.op IN ('INSERT', 'UPDATE') AS credit,
    CASE WHEN c.op IN ('INSERT', 'UPDATE') THEN c.new.realtor_id ELSE c.old.realtor_id END AS rid,
    CASE WHEN c.op IN ('INSERT', 'UPDATE') THEN 0.05 * c.new.cost ELSE -0.05 * c.old.cost END AS delta,
    CASE WHEN c.op IN ('INSERT', 'UPDATE') THEN {_COMPLETE_NEW} ELSE {_COMPLETE_OLD} END AS complete
  FROM c
  UNION ALL
  SELECT c.seq, FALSE, c.old.realtor_id, -0.05 * c.old.cost, {_COMPLETE_NEW} AND {_COMPLETE_OLD}
  FROM c WHERE c.op = 'UPDATE'),
f AS (SELECT rid, min(seq) AS first_seq FROM k WHERE complete AND credit GROUP BY rid)
SELECT k.rid AS realtor_id, sum(k.delta) AS bonus
FROM k JOIN f ON f.rid = k.rid
WHERE k.complete AND (k.credit OR k.seq > f.first_seq)
GROUP BY k.rid
"""


def accrue_bonuses_to(
    t: Tables, bonus_path: str, quarantine_path: str, existing_path: str | None = None
) -> DataFrame:
    """Upsert the bonus table into a new location and quarantine the rejected changes."""
    existing = t.spark.read.parquet(existing_path) if existing_path else None
    balances, rejected = bonus_ledger(t.deal_changes, existing)
    write_table(balances, bonus_path)
    append_table(rejected, quarantine_path)
    return t.spark.read.parquet(bonus_path)


def deal_intake_to(t: Tables, out_dir: str) -> DataFrame:
    """Run the sales intake: verdicts, accepted and quarantined changes, and their effects.

    Writes under ``out_dir``: ``accepted`` and ``quarantine`` (the changes
    with their violation), ``listings`` (status synchronised from accepted
    INSERTs and DELETEs), ``bonuses`` (balances from accepted changes) and
    ``audit`` (one row per accepted change).
    """
    judged = materialize(judged_sales(distinct_changes(t.deal_changes), t.listings, low_rated_listings(t.ratings)))
    write_table(judged.filter("accepted").select(*t.deal_changes.columns), f"{out_dir}/accepted")
    write_table(judged.filter("NOT accepted").drop("accepted", "price_warning"), f"{out_dir}/quarantine")
    accepted = t.spark.read.parquet(f"{out_dir}/accepted")
    status = status_from_changes(accepted).select(
        F.col("object_id").alias("id"), F.col("status").alias("_latest")
    )
    listings = t.listings.join(status, "id", "left").withColumn(
        "status", F.coalesce("_latest", "status")
    ).select(*t.listings.columns)
    write_table(listings, f"{out_dir}/listings")
    balances, _ = bonus_ledger(accepted)
    write_table(balances, f"{out_dir}/bonuses")
    append_table(audit_rows(accepted), f"{out_dir}/audit")
    return judged.select(*VERDICT)


def judged_deals(t: Tables) -> DataFrame:
    """Distinct deals with the ``reason`` to reject them, NULL for clean ones.

    Copies collapse first.  An id still holding two different rows rejects
    all of them; a non-NULL object_id or realtor_id without a parent rejects
    the row.  NULL references pass.
    """
    unique = t.unique_deals_by_id()
    per_id = Window.partitionBy("id")
    listing_ids = t.listings.select(F.col("id").alias("object_id"), F.lit(True).alias("_has_listing"))
    realtor_ids = broadcast_within(
        t, "realtors", t.realtors.select(F.col("id").alias("realtor_id"), F.lit(True).alias("_has_realtor"))
    )
    counted = unique.withColumn("_copies", F.count(F.lit(1)).over(per_id))
    # Rows without an object_id need no lookup; keeping them out of the join
    # stops their NULL keys from gathering in one shuffle partition.
    with_object = counted.filter(F.col("object_id").isNotNull()).join(
        listing_ids, "object_id", "left"
    )
    without_object = counted.filter(F.col("object_id").isNull()).withColumn(
        "_has_listing", F.lit(None).cast("boolean")
    )
    flagged = with_object.unionByName(without_object).join(realtor_ids, "realtor_id", "left")
    reason = (
        F.when(F.col("_copies") > 1, F.lit("conflicting_id"))
        .when(F.col("object_id").isNotNull() & F.col("_has_listing").isNull(), F.lit("dangling_object"))
        .when(F.col("realtor_id").isNotNull() & F.col("_has_realtor").isNull(), F.lit("dangling_realtor"))
    )
    return flagged.select(*t.deals.columns, reason.alias("reason"))


def publish_clean_deals(t: Tables) -> DataFrame:
    """The deals that pass: one row per id, copies collapsed, no dangling references."""
    return judged_deals(t).filter("reason IS NULL").drop("reason")


PUBLISH_CLEAN_DEALS_SQL = """
WITH u AS (SELECT DISTINCT * FROM deals),
c AS (SELECT id FROM u GROUP BY id HAVING count(*) > 1)
SELECT u.* FROM u
WHERE u.id NOT IN (SELECT id FROM c)
  AND (u.object_id IS NULL OR u.object_id IN (SELECT id FROM listings))
  AND (u.realtor_id IS NULL OR u.realtor_id IN (SELECT id FROM realtors))
"""


def publish_clean_deals_to(t: Tables, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean deals to a new location and the rejected rows to the quarantine."""
    judged = materialize(judged_deals(t))
    write_table(judged.filter("reason IS NULL").drop("reason"), clean_path)
    append_table(judged.filter("reason IS NOT NULL"), quarantine_path)
    return t.spark.read.parquet(clean_path)
