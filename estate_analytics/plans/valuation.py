"""What homes are worth and how fast they sell: price indices, estimates, comparable sales, waiting times.

The models are fitted from small tables that Spark aggregates first (pairs of
years, medians per level, summaries per day), so only those reach one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.functions.exprs import date_lit, ppm, ratio, whole_months
from estate_analytics.operators.joins import named
from estate_analytics.operators.lineage import materialize
from estate_analytics.operators.ordering import extreme_before
from estate_analytics.sources.sinks import append_table
from estate_analytics.sources.tables import Tables

# -- repeat-sales price index ----------------------------------------------------


def solve_levels(pairs: pd.DataFrame, years: list[int]) -> dict[int, float]:
    """Levels of the years that chains of pairs link to the first one, which has level 0.

    ``pairs`` gives for two years the number ``n`` of sale pairs and the sum
    ``change`` of their log price changes.  The levels minimise the squared
    differences between each pair's change and that of the levels.
    """
    linked, grown = {years[0]}, True
    while grown:
        near = {y for a, b in zip(pairs["earlier"], pairs["later"]) if a in linked or b in linked for y in (a, b)}
        grown = not near <= linked
        linked |= near
    rest = sorted(linked - {years[0]})
    if not rest:
        return {years[0]: 0.0}
    at = {y: k for k, y in enumerate(rest)}
    normal, right = np.zeros((len(rest), len(rest))), np.zeros(len(rest))
    for row in pairs.itertuples():
        ends = [(at[y], sign) for y, sign in ((row.later, 1), (row.earlier, -1)) if y in at and row.earlier != row.later]
        for i, s in ends:
            right[i] += s * row.change
            for j, r in ends:
                normal[i, j] += s * r * row.n
    return {years[0]: 0.0, **dict(zip(rest, np.linalg.solve(normal, right).tolist()))}


def _index_of_district(rows: pd.DataFrame) -> pd.DataFrame:
    """``rows`` are a district's pair sums and, with ``earlier`` missing, its sales per year."""
    sales = rows[rows["earlier"].isna()].sort_values("later")
    pairs = rows[rows["earlier"].notna()]
    levels = solve_levels(pairs.astype({"earlier": int}), sales["later"].tolist())
    return pd.DataFrame({
        "district_id": sales["district_id"], "year": sales["later"], "sales": sales["n"],
        "price_index": [100 * np.exp(levels[y]) if y in levels else None for y in sales["later"]],
    })


def district_price_index(t: Tables) -> DataFrame:
    """Price level per district and year (first year = 100) from listings that sold more than once.

    Each sale is paired with the listing's next one.  A district's least squares
    need only the number of pairs and the summed log change for two years, so one
    task gets at most a row for every two calendar years.
    """
    homes = t.listings.filter(F.col("district_id").isin([i for i, _ in t.lookup_rows("districts")])).select(
        F.col("id").alias("object_id"), "district_id"
    )
    usable = t.deals.filter(F.col("sale_date").isNotNull() & (F.col("cost") > 0)).select("id", "object_id", "sale_date", "cost").distinct()
    sales = usable.join(homes, "object_id").select(
        "object_id", "district_id", "sale_date", "id", F.year("sale_date").alias("later"), "cost", F.struct("sale_date", "id", "cost").alias("sale")
    )
    paired = extreme_before(sales, "object_id", ["sale_date", "id"], "sale", "last")
    per_year = paired.groupBy("district_id", F.lit(None).cast("int").alias("earlier"), "later").agg(
        F.count(F.lit(1)).alias("n"), F.lit(0.0).alias("change")
    )
    moves = paired.filter(F.col("last").isNotNull()).groupBy("district_id", F.year("last.sale_date").alias("earlier"), "later").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("cost") / F.col("last.cost"))).alias("change")
    )
    index = per_year.unionByName(moves).groupBy("district_id").applyInPandas(
        _index_of_district, "district_id long, year int, sales long, price_index double"
    )
    return index.join(named(t.districts, "district"), "district_id").select("district_id", "district", "year", "sales", "price_index")


# -- estimated asking prices -----------------------------------------------------

# What a price per m² depends on: a column and the highest level told apart.
TRAITS = {"type_id": 60, "rooms": 30, "district_id": 200, "material_id": 60, "floor": 60, "size": 30}
ROUNDS = 2
ACCURACY = 1000  # A median may be off by a thousandth of the ranks.
TEST_EVERY = 5


def _levels(listings: DataFrame) -> DataFrame:
    """Each trait as a whole number from -1 (unknown) to its highest level; areas count in steps of a fifth."""
    size = F.floor(F.log(F.col("square")) / np.log(1.2))
    known = lambda c, most: F.greatest(F.lit(-1), F.least(F.lit(most), F.coalesce(size if c == "size" else F.col(c), F.lit(-1)))).cast("int")
    return listings.select("id", "square", "cost", *[known(c, most).alias(c) for c, most in TRAITS.items()])


def _effect(trait: str, effects: dict[int, float]) -> Column:
    """The effect of a row's level as one literal array look-up; 0 for levels that weren't learned."""
    values = [float(effects.get(k, 0.0)) for k in range(-1, TRAITS[trait] + 1)]
    return F.get(F.lit(values), F.col(trait) + 1)


def estimate_listing_prices(t: Tables, rounds: int = ROUNDS) -> DataFrame:
    """The expected asking price of every listing with an area.

    The logarithm of the price per m² is a sum of effects, one for each trait of a
    listing, fitted by median polish: in turn each trait takes the median of what
    the others leave unexplained.  A median ignores how far off a mistyped price
    is.  Listings whose id is a multiple of 5 are kept for testing and never learned.
    """
    listings = _levels(t.listings.filter(F.col("square") > 0))
    price = F.log(F.col("cost") / F.col("square"))
    # Read once for every trait and round, so only its few columns are kept.
    learned = materialize(listings.filter((F.col("cost") > 0) & (F.col("id") % TEST_EVERY != 0)).drop("id"))
    level = learned.agg(F.percentile_approx(price, 0.5, ACCURACY)).first()[0]
    effects: dict[str, dict[int, float]] = {trait: {} for trait in TRAITS}
    fitted = lambda: sum((_effect(trait, found) for trait, found in effects.items()), F.lit(level or 0.0))
    for _ in range(rounds if level is not None else 0):
        for trait in TRAITS:
            left = learned.groupBy(trait).agg(F.percentile_approx(price - fitted(), 0.5, ACCURACY).alias("median"))
            for row in left.collect():
                effects[trait][row[trait]] = effects[trait].get(row[trait], 0.0) + row["median"]
    estimates = listings.select("id", (F.exp(fitted()) * F.col("square")).alias("estimate"))
    without = t.listings.filter(F.coalesce(F.col("square") <= 0, F.lit(True))).select("id", F.lit(None).cast("double").alias("estimate"))
    return estimates.unionByName(without)


# -- price levels from daily summaries ---------------------------------------------

# Items a summary keeps; the rank error of a quantile is then about 0.1 %, and 0 up to this many prices.
SKETCH_ITEMS = 4096
QUARTILES = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}
WINDOW_MONTHS = 12


def daily_price_summaries(t: Tables) -> DataFrame:
    """(district_id, day, listings, prices): the number of listings of a day and a mergeable sketch of their prices per m²."""
    counted = t.listings.filter(
        F.col("district_id").isin([i for i, _ in t.lookup_rows("districts")]) & F.col("list_date").isNotNull()
        & (F.col("cost") > 0) & (F.col("square") > 0)
    )
    return counted.groupBy("district_id", F.col("list_date").alias("day")).agg(
        F.count(F.lit(1)).alias("listings"), F.kll_sketch_agg_double(ppm(), F.lit(SKETCH_ITEMS)).alias("prices")
    )


def price_levels(summaries: DataFrame, districts: DataFrame) -> DataFrame:
    """Quartiles per district and month over that month and the eleven before, from stored summaries.

    Summaries of one day may lie in several rows.  Days are merged to months
    first, then each month counts for itself and the eleven that follow.
    """
    merge = [F.sum("listings").alias("listings"), F.kll_merge_agg_double("prices", F.lit(SKETCH_ITEMS)).alias("prices")]
    months = summaries.groupBy("district_id", F.trunc("day", "month").alias("month")).agg(*merge)
    present = months.select("district_id", "month")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(WINDOW_MONTHS - 1)))
    spread = months.select("district_id", "month", "listings", "prices", ahead.alias("k")).withColumn("month", F.add_months("month", F.col("k")))
    levels = spread.join(F.broadcast(present), ["district_id", "month"]).groupBy("district_id", "month").agg(*merge)
    return levels.join(F.broadcast(districts.select(F.col("id").alias("district_id"), F.col("name").alias("district"))), "district_id").select(
        "district_id", "district", "month", "listings",
        *[F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in QUARTILES.items()],
    )


def district_price_levels(t: Tables) -> DataFrame:
    """``price_levels`` of all listings at once."""
    return price_levels(daily_price_summaries(t), t.districts)


def district_price_levels_to(t: Tables, summaries_path: str) -> DataFrame:
    """Add the listings of ``t``, such as one new day's, to the stored summaries; returns the levels of all days so far."""
    append_table(daily_price_summaries(t), summaries_path)
    return price_levels(t.spark.read.parquet(summaries_path), t.districts)


# -- comparable sales ------------------------------------------------------------

NEAREST = 5


def comparable_sales(t: Tables, nearest: int = NEAREST) -> DataFrame:
    """For every listing on sale, the sales of the ``nearest`` most similar other homes by area.

    Homes are alike if district, type and number of rooms agree.  Of those with
    one area only the latest few sales can be among the nearest, so they are
    reduced to cells of one area each.  A listing looks at as many cells on
    either side as it needs sales; both steps keep one more, since a home isn't
    compared with itself.
    """
    kind, most = ["district_id", "type_id", "rooms"], nearest + 1
    exact = F.col("square").cast("decimal(38,10)")
    latest = t.deals.filter(F.col("sale_date").isNotNull() & (F.col("cost") > 0)).groupBy(F.col("object_id").alias("id")).agg(
        F.max(F.struct("sale_date", F.col("id").alias("deal_id"), F.col("cost").alias("price"))).alias("sale")
    )
    homes = t.listings.filter(F.col("square") > 0).dropna(subset=kind).select("id", *kind, "square", exact.alias("area"))
    order = Window.partitionBy(*kind, "area").orderBy(F.desc("sale.sale_date"), F.desc("sale.deal_id"))
    best = homes.join(latest, "id").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)
    cells = best.groupBy(*kind, "area").agg(F.collect_list(F.struct(
        "area", "id", "sale.sale_date", "sale.deal_id", (F.col("sale.price") / F.col("square")).alias("ppm"),
    )).alias("sales"))
    wanted = t.listings.filter("status").select("id", *kind, "cost", "square", exact.alias("area"))
    asked = wanted.filter(F.col("square") > 0).dropna(subset=kind).select(*kind, "area").distinct()
    # The number of cells up to an area places both kinds of cells on one scale.
    upto = Window.partitionBy(*kind).orderBy("area").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = cells.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True).withColumn(
        "place", F.count("sales").over(upto)
    )
    near = F.explode(F.sequence(F.col("place") - most, F.col("place") + nearest))
    around = placed.filter("NOT asked").select(*kind, "sales", near.alias("place"))
    apart = lambda s: F.struct(F.abs(s["area"] - F.col("area")).alias("apart"), (-F.unix_date(s["sale_date"])).alias("age"), (-s["deal_id"]).alias("back"), s["id"].alias("id"), s["ppm"].alias("ppm"))
    found = placed.filter("asked").select(*kind, "area", "place").join(around, [*kind, "place"]).groupBy(*kind, "area").agg(
        F.flatten(F.collect_list("sales")).alias("sales")
    ).select(*kind, "area", F.slice(F.array_sort(F.transform("sales", apart)), 1, most).alias("sales"))
    usable = F.when(F.col("square") > 0, F.col("area"))
    joined = wanted.withColumn("area", usable).join(found, [*kind, "area"], "left")
    own = joined.withColumn("sales", F.slice(F.filter(F.coalesce("sales", F.array().cast(found.schema["sales"].dataType)), lambda s: s["id"] != F.col("id")), 1, nearest))
    total = F.aggregate("sales", F.lit(0.0), lambda a, s: a + s["ppm"])
    return own.select(
        "id", F.transform("sales", lambda s: -s["back"]).alias("sale_ids"), ratio(total, F.size("sales")).alias("sale_ppm"), "cost", "square",
    ).select("id", "sale_ids", "sale_ppm", ((ratio(ppm(), "sale_ppm") - 1) * 100).alias("diff_percent"))


COMPARABLE_SALES_SQL = """
WITH s AS (SELECT object_id, id AS deal_id, cost, sale_date, row_number() OVER (PARTITION BY object_id ORDER BY sale_date DESC, id DESC) AS n
           FROM deals WHERE sale_date IS NOT NULL AND cost > 0),
c AS (SELECT l.*, s.deal_id, s.cost AS price, s.sale_date FROM listings l JOIN s ON s.object_id = l.id AND s.n = 1 WHERE l.square > 0),
p AS (SELECT q.id, c.deal_id, c.price / c.square AS ppm,
        row_number() OVER (PARTITION BY q.id ORDER BY abs(q.square::DECIMAL(38,10) - c.square::DECIMAL(38,10)), c.sale_date DESC, c.deal_id DESC) AS n
      FROM listings q JOIN c ON c.district_id = q.district_id AND c.type_id = q.type_id AND c.rooms = q.rooms AND c.id <> q.id
      WHERE q.status AND q.square > 0),
f AS (SELECT id, list(deal_id ORDER BY n) AS sale_ids, avg(ppm) AS sale_ppm FROM p WHERE n <= 5 GROUP BY id)
SELECT q.id, coalesce(f.sale_ids, []) AS sale_ids, f.sale_ppm, (q.cost / NULLIF(q.square, 0) / f.sale_ppm - 1) * 100 AS diff_percent
FROM listings q LEFT JOIN f ON f.id = q.id WHERE q.status
"""


# -- time to sale ----------------------------------------------------------------


def time_to_sale(t: Tables, as_of: str = "2023-12-31") -> DataFrame:
    """Per property type and month on the market, the share of homes not yet sold (product-limit estimate).

    A home still unsold counts in ``at_risk`` for as long as it was watched.  All
    but the last step is one count per type and number of months.
    """
    end = date_lit(as_of)
    listed = t.listings.filter(F.col("list_date") <= end).select("id", "type_id", "list_date")
    days = t.deals.filter(F.col("sale_date") <= end).select(F.col("object_id").alias("id"), "sale_date").distinct()
    first = days.join(listed.select("id", "list_date"), "id").filter(F.col("sale_date") >= F.col("list_date")).groupBy("id").agg(
        F.min("sale_date").alias("sold_on")
    )
    months = whole_months("list_date", F.coalesce("sold_on", end))
    counts = listed.join(first, "id", "left").groupBy("type_id", months.alias("month")).agg(
        F.count(F.lit(1)).alias("homes"), F.count("sold_on").alias("sold")
    )
    # Months without a home fill the gaps.
    gaps = counts.groupBy("type_id").agg(F.max("month").alias("last")).select(
        "type_id", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("month"), F.lit(0).alias("homes"), F.lit(0).alias("sold")
    )
    whole = counts.unionByName(gaps).groupBy("type_id", "month").agg(F.sum("homes").alias("homes"), F.sum("sold").alias("sold"))
    by_month = Window.partitionBy("type_id").orderBy("month")
    later = by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = whole.withColumn("at_risk", F.sum("homes").over(later))
    return at_risk.select(
        "type_id", "month", "at_risk", "sold", F.product(1 - F.col("sold") / F.col("at_risk")).over(by_month).alias("share_unsold")
    )


TIME_TO_SALE_SQL = """
WITH h AS (
  SELECT l.id, l.type_id, l.list_date AS a, min(d.sale_date) AS b FROM listings l
  LEFT JOIN deals d ON d.object_id = l.id AND d.sale_date BETWEEN l.list_date AND DATE '2023-12-31'
  WHERE l.list_date <= DATE '2023-12-31' GROUP BY ALL),
m AS (SELECT type_id, b IS NOT NULL AS sold, coalesce(b, DATE '2023-12-31') AS e,
        (year(e) - year(a)) * 12 + month(e) - month(a) - CASE WHEN day(e) < day(a) THEN 1 ELSE 0 END AS months FROM h),
g AS (SELECT type_id, unnest(range(0, max(months) + 1)) AS month FROM m GROUP BY type_id),
r AS (SELECT g.type_id, CAST(g.month AS INTEGER) AS month, count(*) AS at_risk, count(*) FILTER (sold AND months = month) AS sold
      FROM g JOIN m ON m.type_id IS NOT DISTINCT FROM g.type_id AND m.months >= g.month GROUP BY 1, 2)
SELECT *, product(1 - sold / at_risk) OVER (PARTITION BY type_id ORDER BY month) AS share_unsold FROM r
"""
