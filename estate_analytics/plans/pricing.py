"""Pricing jobs: markdown of stale listings, price per m² against the district,
price history capture and report, and sale amounts in words.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.exprs import ppm, ratio, round_half_up, timestamp_lit
from estate_analytics.functions.spelling import spell_roubles
from estate_analytics.operators.changes import distinct_changes
from estate_analytics.operators.joins import broadcast_if_small
from estate_analytics.sources.sinks import append_table, write_table
from estate_analytics.sources.tables import Tables, per_listing

# Markdown tiers, first match wins: (months on the books, mean rating below, factor).
MARKDOWN_TIERS = [(12, 4, 0.8), (9, 5, 0.9), (6, 6, 0.95)]


def minus_months(ts: dt.datetime, months: int) -> dt.datetime:
    """Calendar subtraction: the same day and time ``months`` earlier, clamped to month end."""
    total = ts.year * 12 + (ts.month - 1) - months
    year, month = divmod(total, 12)
    day = min(ts.day, calendar.monthrange(year, month + 1)[1])
    return ts.replace(year=year, month=month + 1, day=day)


def _parse_ts(value: str) -> dt.datetime:
    return dt.datetime.fromisoformat(value)


def mark_down_stale(t: Tables, as_of: str = "2023-01-01 00:00:00") -> DataFrame:
    """New asking price of every listing after cutting stale, poorly rated ones.

    A listing's mean rating is aggregated per listing before the join, so
    heavily rated listings cost one row.  new cost = cost / square × factor ×
    square; a zero or missing area keeps the cost as it is.
    """
    when = _parse_ts(as_of)
    means = t.ratings.groupBy("object_id").agg(F.avg("rate").alias("m"))
    listings = t.listings.select("id", "cost", "square", "list_date").join(
        means.withColumnRenamed("object_id", "id"), "id", "left"
    )
    listed = F.col("list_date").cast("timestamp_ntz")
    factor = None
    for months, below, cut in MARKDOWN_TIERS:
        cutoff = timestamp_lit(minus_months(when, months).isoformat(sep=" "))
        cond = (listed < cutoff) & (F.col("m") < below)
        factor = F.when(cond, F.lit(cut)) if factor is None else factor.when(cond, F.lit(cut))
    factor = factor.otherwise(F.lit(1.0))
    sq = F.col("square")
    new_cost = F.when(sq.isNull() | (sq == 0), F.col("cost")).otherwise(
        F.col("cost") / sq * factor * sq
    )
    return listings.select("id", new_cost.alias("cost"))


MARK_DOWN_STALE_SQL = """
WITH m AS (SELECT object_id, avg(rate) AS m FROM ratings GROUP BY object_id),
j AS (
  SELECT l.id, l.cost, l.square, l.list_date, m.m,
    CASE WHEN l.list_date < TIMESTAMP '2022-01-01 00:00:00' AND m.m < 4 THEN 0.8
         WHEN l.list_date < TIMESTAMP '2022-04-01 00:00:00' AND m.m < 5 THEN 0.9
         WHEN l.list_date < TIMESTAMP '2022-07-01 00:00:00' AND m.m < 6 THEN 0.95
         ELSE 1.0 END AS f
  FROM listings l LEFT JOIN m ON m.object_id = l.id)
SELECT id, CASE WHEN square IS NULL OR square = 0 THEN cost ELSE cost / square * f * square END AS cost
FROM j
"""


def mark_down_stale_to(
    t: Tables, listings_path: str, history_path: str, as_of: str = "2023-01-01 00:00:00"
) -> DataFrame:
    """Write the marked-down listings snapshot and append one history row per listing.

    The snapshot goes to a new location (``listings_path`` must not exist);
    running the job again on that snapshot compounds the cut.
    """
    new_cost = mark_down_stale(t, as_of)
    snapshot = t.listings.drop("cost").join(new_cost, "id").select(*t.listings.columns)
    write_table(snapshot, listings_path)
    written = t.spark.read.parquet(listings_path)
    history = written.select(
        F.lit(None).cast("long").alias("seq"),
        F.col("id").alias("object_id"),
        ppm().alias("new_price"),
        timestamp_lit(as_of).alias("date_changed"),
    )
    append_table(history, history_path)
    return written


def ppm_vs_district(t: Tables, object_id: int | None = None) -> DataFrame:
    """Each listing's price per m² and whether it is above its district's mean."""
    listings = t.listings.select("id", "district_id", ppm().alias("ppm"))
    means = broadcast_if_small(
        listings.filter(F.col("district_id").isNotNull())
        .groupBy("district_id")
        .agg(F.avg("ppm").alias("mean_ppm"))
    )
    label = F.when(F.col("ppm") > F.col("mean_ppm"), F.lit("Больше средней")).otherwise(
        F.lit("Меньше средней")
    )
    if object_id is not None:
        listings = listings.filter(F.col("id") == object_id)
    return listings.join(means, "district_id", "left").select("id", "ppm", label.alias("price_vs_avg"))


PPM_VS_DISTRICT_SQL = """
WITH p AS (SELECT id, district_id, cost / NULLIF(square, 0) AS ppm FROM listings),
m AS (SELECT district_id, avg(ppm) AS mean_ppm FROM p WHERE district_id IS NOT NULL GROUP BY 1)
SELECT p.id, p.ppm,
  CASE WHEN p.ppm > m.mean_ppm THEN 'Больше средней' ELSE 'Меньше средней' END AS price_vs_avg
FROM p LEFT JOIN m ON m.district_id = p.district_id
"""


def capture_price_history(t: Tables) -> DataFrame:
    """One price-per-m² observation per listing INSERT or UPDATE, unchanged prices included."""
    return price_history_rows(distinct_changes(t.listing_changes))


def price_history_rows(changes: DataFrame) -> DataFrame:
    """History rows of a (deduplicated) listing change feed; DELETEs give none."""
    return changes.filter(F.col("op").isin("INSERT", "UPDATE")).select(
        "seq",
        F.col("new.id").alias("object_id"),
        ratio(F.col("new.cost"), F.col("new.square")).alias("new_price"),
        F.col("ts").alias("date_changed"),
    )


CAPTURE_PRICE_HISTORY_SQL = """
SELECT DISTINCT seq, new.id AS object_id, new.cost / NULLIF(new.square, 0) AS new_price,
       ts AS date_changed
FROM listing_changes WHERE op IN ('INSERT', 'UPDATE')
"""


def capture_price_history_to(t: Tables, history_path: str) -> DataFrame:
    rows = capture_price_history(t)
    append_table(rows, history_path)
    return rows


@per_listing
def price_history_report(t: Tables, history: DataFrame | None = None) -> DataFrame:
    """Every history row against the listing's current price per m² (never the previous row)."""
    history = history if history is not None else capture_price_history(t)
    current = t.listings.select(F.col("id").alias("object_id"), ppm().alias("current"))
    diff = F.col("new_price") - F.col("current")
    warning = (
        F.when(F.col("new_price") > F.col("current"), F.lit("Увеличение цены"))
        .when(F.col("new_price") < F.col("current"), F.lit("Уменьшение цены"))
        .otherwise(F.lit("Цена не изменилась"))
    )
    return history.join(current, "object_id").select(
        "seq",
        "object_id",
        "date_changed",
        "new_price",
        round_half_up(diff, 2).alias("diff_price"),
        round_half_up(ratio(diff, F.col("current")) * 100, 2).alias("diff_percent"),
        warning.alias("warning"),
    )


PRICE_HISTORY_REPORT_SQL = """
WITH h AS (
  SELECT DISTINCT seq, new.id AS object_id, new.cost / NULLIF(new.square, 0) AS new_price,
         ts AS date_changed
  FROM listing_changes WHERE op IN ('INSERT', 'UPDATE')),
c AS (SELECT id, cost / NULLIF(square, 0) AS cur FROM listings)
SELECT h.seq, h.object_id, h.date_changed, h.new_price,
  round((h.new_price - c.cur)::DECIMAL(38,10), 2)::DOUBLE AS diff_price,
  round(((h.new_price - c.cur) / NULLIF(c.cur, 0) * 100)::DECIMAL(38,10), 2)::DOUBLE AS diff_percent,
  CASE WHEN h.new_price > c.cur THEN 'Увеличение цены' WHEN h.new_price < c.cur THEN 'Уменьшение цены'
       ELSE 'Цена не изменилась' END AS warning
FROM h JOIN c ON c.id = h.object_id
"""


def spell_sale_amounts(t: Tables, column: str = "cost") -> DataFrame:
    """Every (distinct) sale with its whole-rouble price in Russian words."""
    # Copies agree in every column, so the two that are needed tell them apart as well.
    return t.deals.select("id", column).distinct().select(
        F.col("id").alias("deal_id"),
        F.col(column).alias("amount"),
        spell_roubles(F.col(column)).alias("amount_words"),
    )


def spell_sale_amounts_grammatical(t: Tables, column: str = "cost") -> DataFrame:
    """The same as ``spell_sale_amounts``, whose wording is grammatical; kept for callers of this name."""
    return spell_sale_amounts(t, column)
