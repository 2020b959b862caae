"""Change feeds: deduplication, merging into snapshots, status and audit rows.

A change feed has ``seq`` (commit order), ``op`` (INSERT / UPDATE / DELETE),
the ``old`` and ``new`` row images and the commit ``ts`` and ``user``.  Rows
sharing a seq are re-deliveries of one change.  Merges never replay the feed
row by row: every key touched is decided by its highest-seq event, found
with one ``max_by`` aggregate (partially aggregated before the shuffle), and
one full outer join with the snapshot keeps the untouched rows.  Because the
merged snapshot is a pure function of the old snapshot and the feed, a job
that stops half-way is simply run again; no change can be applied twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.sources.schemas import schema_of
from estate_analytics.sources.sinks import write_once, write_table
from estate_analytics.sources.tables import Tables

DEAL_FIELDS = ["id", "object_id", "sale_date", "realtor_id", "cost"]
LISTING_FEED_FIELDS = ["district_id", "type_id", "status", "cost", "square", "cost_per_m2"]


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per seq: re-delivered copies of a change collapse.

    Rows sharing a seq are identical copies, so a full-row distinct (a hash
    aggregate with map-side combining) keeps exactly one of each.
    """
    return feed.dropDuplicates()


def audit_rows(changes: DataFrame) -> DataFrame:
    """Audit rows of a deduplicated feed: date, HH:mm:ss time, operation and user."""
    return changes.select(
        "seq",
        F.to_date("ts").alias("event_date"),
        F.format_string("%02d:%02d:%02d", F.hour("ts"), F.minute("ts"), F.second("ts")).alias("event_time"),
        F.col("op").alias("operation"),
        F.col("user").alias("user_name"),
    )


def audit_log(t: Tables) -> DataFrame:
    """One audit row per distinct change to the sales table."""
    return audit_rows(distinct_changes(t.deal_changes))


AUDIT_LOG_SQL = """
SELECT DISTINCT seq, CAST(ts AS DATE) AS event_date, strftime(ts, '%H:%M:%S') AS event_time,
       op AS operation, "user" AS user_name
FROM deal_changes
"""


def _latest(events: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Per key, the values of the event with the highest (seq, prio)."""
    order = F.struct("seq", "prio")
    payload = F.struct("prio", *value_cols)
    return (
        events.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(payload, order).alias("w"))
        .select(key, "w.*")
    )


def _events(changes: DataFrame, kinds: list[tuple[Column, str, int, list[Column]]]) -> DataFrame:
    """One pass over the feed: each change becomes up to len(kinds) (id, seq, prio, values) events.

    ``kinds`` holds (condition, image, prio, values): when the condition holds,
    the event keys on ``image``.id with those values.
    """
    structs = [
        F.when(cond, F.struct(F.col(f"{image}.id").alias("id"), F.col("seq"),
                              F.lit(prio).alias("prio"), *values))
        for cond, image, prio, values in kinds
    ]
    return (
        changes.select(F.explode(F.array(*structs)).alias("e"))
        .filter(F.col("e").isNotNull())
        .select("e.*")
    )


def _merge(snapshot: DataFrame, latest: DataFrame, feed_columns: list[str]) -> DataFrame:
    """Snapshot rows untouched by the feed, plus the ids whose latest event puts a row.

    One full outer join on id: an id whose latest event removes it drops out;
    a put takes the feed's columns and keeps the snapshot's other columns
    (NULL when the id is new).
    """
    columns = snapshot.columns
    s = snapshot.alias("s")
    merged = s.join(latest.alias("l"), "id", "full_outer").filter(
        F.col("l.prio").isNull() | (F.col("l.prio") == 1)
    )
    pick = [
        F.when(F.col("l.prio").isNotNull(), F.col(f"l.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
        if c in feed_columns else F.col(f"s.{c}").alias(c)
        for c in columns if c != "id"
    ]
    return merged.select("id", *pick).select(*columns)


def merge_deal_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Sales snapshot after applying a deduplicated feed in seq order.

    INSERT puts ``new`` under new.id; UPDATE removes old.id and puts ``new``
    under new.id (the put wins when both ids are equal); DELETE removes
    old.id.  Values come from ``new`` as given, NULL fields included.
    """
    values = [c for c in DEAL_FIELDS if c != "id"]
    op = F.col("op")
    nulls = [F.lit(None).cast(snapshot.schema[c].dataType).alias(c) for c in values]
    events = _events(changes, [
        (op.isin("INSERT", "UPDATE"), "new", 1, [F.col(f"new.{c}").alias(c) for c in values]),
        (op.isin("UPDATE", "DELETE"), "old", 0, nulls),
    ])
    latest = _latest(events, "id", values)
    return _merge(snapshot, latest, values)


def apply_deal_changes(t: Tables) -> DataFrame:
    """The sales table as it stands after the last change of the feed."""
    return merge_deal_changes(t.unique_deals_by_id(), distinct_changes(t.deal_changes))


APPLY_DEAL_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM deal_changes),
ev AS (
  SELECT new.id AS id, seq, 1 AS prio, new.object_id AS object_id, new.sale_date AS sale_date,
         new.realtor_id AS realtor_id, new.cost AS cost
  FROM c WHERE op IN ('INSERT', 'UPDATE')
  UNION ALL
  SELECT old.id, seq, 0, NULL, NULL, NULL, NULL FROM c WHERE op IN ('UPDATE', 'DELETE')),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, prio DESC) AS rn
    FROM ev WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, object_id, sale_date, realtor_id, cost FROM w WHERE prio = 1
UNION ALL
SELECT d.id, d.object_id, d.sale_date, d.realtor_id, d.cost
FROM (SELECT DISTINCT * FROM deals) d
WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.id = d.id)
"""


def merge_listing_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Listings snapshot after a deduplicated feed: the highest-seq change per id decides.

    DELETE (by old.id) removes the listing; INSERT or UPDATE (by new.id) sets
    the feed's columns and keeps the snapshot's other columns when the id
    exists there (NULL otherwise).
    """
    op = F.col("op")
    nulls = [F.lit(None).cast(snapshot.schema[c].dataType).alias(c) for c in LISTING_FEED_FIELDS]
    events = _events(changes, [
        (op.isin("INSERT", "UPDATE"), "new", 1,
         [F.col(f"new.{c}").alias(c) for c in LISTING_FEED_FIELDS]),
        (op == "DELETE", "old", 0, nulls),
    ])
    latest = _latest(events, "id", LISTING_FEED_FIELDS)
    return _merge(snapshot, latest, LISTING_FEED_FIELDS)


def apply_listing_changes(t: Tables) -> DataFrame:
    """The listings table after the listing change feed."""
    return merge_listing_changes(t.listings, distinct_changes(t.listing_changes))


APPLY_LISTING_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_changes),
ev AS (
  SELECT new.id AS id, seq, 1 AS prio, new.district_id AS district_id, new.type_id AS type_id,
         new.status AS status, new.cost AS cost, new.square AS square, new.cost_per_m2 AS cost_per_m2
  FROM c WHERE op IN ('INSERT', 'UPDATE')
  UNION ALL
  SELECT old.id, seq, 0, NULL, NULL, NULL, NULL, NULL, NULL FROM c WHERE op = 'DELETE'),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, prio DESC) AS rn
    FROM ev WHERE id IS NOT NULL) WHERE rn = 1)
SELECT w.id, w.district_id, l.address, l.floor, l.rooms, w.type_id, w.status, w.cost,
       l.description, l.material_id, w.square, l.list_date, w.cost_per_m2
FROM w LEFT JOIN listings l ON l.id = w.id WHERE w.prio = 1
UNION ALL
SELECT l.* FROM listings l WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.id = l.id)
"""


def write_snapshot(df: DataFrame, root: str, version: int | str) -> str:
    """Write a snapshot as version ``version`` under ``root`` once; return its path.

    If the version already has a finished attempt (a previous run got that
    far), that attempt is returned and nothing is written; otherwise a new
    attempt is written beside any unfinished one.
    """
    return write_once(df, f"{root.rstrip('/')}/v={version}")


def feed_version(changes: DataFrame) -> str:
    """A name for exactly these changes: last seq, number of rows, and a hash of their content.

    Late rows with a lower seq give another name, so a rerun applies them.
    """
    digest = F.xxhash64(*changes.columns)
    last, n, content = changes.agg(F.max("seq"), F.count("*"), F.bit_xor(digest)).first()
    return f"{last}-{n}-{(content or 0) % 2**64:016x}"


def apply_deal_changes_to(t: Tables, root: str) -> str:
    """Write the merged sales snapshot to a new version named after the feed's content."""
    changes = distinct_changes(t.deal_changes)
    return write_snapshot(merge_deal_changes(t.unique_deals_by_id(), changes), root, feed_version(changes))


def apply_listing_changes_to(t: Tables, root: str) -> str:
    """Write the merged listings snapshot to a new version named after the feed's content."""
    changes = distinct_changes(t.listing_changes)
    return write_snapshot(merge_listing_changes(t.listings, changes), root, feed_version(changes))


def status_from_changes(changes: DataFrame) -> DataFrame:
    """Per listing named by an INSERT or DELETE: FALSE (sold) or TRUE by the latest one."""
    inserts = changes.filter(F.col("op") == "INSERT").select(
        F.col("new.object_id").alias("object_id"), "seq", F.lit(False).alias("status")
    )
    deletes = changes.filter(F.col("op") == "DELETE").select(
        F.col("old.object_id").alias("object_id"), "seq", F.lit(True).alias("status")
    )
    return (
        inserts.unionByName(deletes)
        .filter(F.col("object_id").isNotNull())
        .groupBy("object_id")
        .agg(F.max_by("status", "seq").alias("status"))
    )


def sync_listing_status(t: Tables) -> DataFrame:
    """Each listing's on-sale flag after the sales inserted and deleted by the feed."""
    latest = status_from_changes(distinct_changes(t.deal_changes)).withColumnRenamed(
        "object_id", "id"
    ).withColumnRenamed("status", "latest")
    return t.listings.select("id", "status").join(latest, "id", "left").select(
        "id", F.coalesce("latest", "status").alias("status")
    )


SYNC_LISTING_STATUS_SQL = """
WITH c AS (SELECT DISTINCT * FROM deal_changes),
ev AS (
  SELECT new.object_id AS object_id, seq, FALSE AS st FROM c WHERE op = 'INSERT'
  UNION ALL
  SELECT old.object_id, seq, TRUE FROM c WHERE op = 'DELETE'),
w AS (SELECT object_id, arg_max(st, seq) AS st FROM ev WHERE object_id IS NOT NULL GROUP BY 1)
SELECT l.id, coalesce(w.st, l.status) AS status FROM listings l LEFT JOIN w ON w.object_id = l.id
"""


def sync_listing_status_to(t: Tables, path: str) -> DataFrame:
    """Write the listings snapshot with the synchronised status to a new location."""
    status = sync_listing_status(t).withColumnRenamed("status", "_status")
    snapshot = t.listings.join(status, "id").withColumn("status", F.col("_status")).select(
        *t.listings.columns
    )
    write_table(snapshot, path)
    return t.spark.read.schema(schema_of("listings")).parquet(path)
