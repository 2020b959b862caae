"""Grouped reports over listings, sales and ratings.

Groupings by district, type or material first aggregate on the id (a map-side
partial aggregate) and only then attach the lookup's name through a broadcast
join.  Rating reports reduce ratings per (listing, criterion) before joining
the listings, so a listing with a huge number of ratings costs one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.exprs import ratio, round_half_up
from estate_analytics.operators.joins import broadcast_within, id_filter, named
from estate_analytics.sources.tables import Tables


def count_by_floor(t: Tables) -> DataFrame:
    """Listings per floor value; NULL floors form one group."""
    return t.listings.groupBy("floor").agg(F.count(F.lit(1)).alias("n_listings"))


COUNT_BY_FLOOR_SQL = """
SELECT floor, count(*) AS n_listings FROM listings GROUP BY floor
"""


def count_by_district(t: Tables) -> DataFrame:
    """Listings per district name; NULL or dangling districts are not counted."""
    per_id = t.listings.groupBy("district_id").agg(F.count(F.lit(1)).alias("n"))
    return totals_by_name(per_id, t, "districts", "district", n_listings="n")


COUNT_BY_DISTRICT_SQL = """
SELECT d.name AS district, count(*) AS n_listings
FROM listings l JOIN districts d ON d.id = l.district_id GROUP BY d.name
"""


def count_by_type(t: Tables, rooms: int = 2) -> DataFrame:
    """Listings with ``rooms`` rooms per property type name."""
    per_id = t.listings.filter(F.col("rooms") == rooms).groupBy("type_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return totals_by_name(per_id, t, "property_types", "type", n_listings="n")


COUNT_BY_TYPE_SQL = """
SELECT p.name AS type, count(*) AS n_listings
FROM listings l JOIN property_types p ON p.id = l.type_id
WHERE l.rooms = 2 GROUP BY p.name
"""


def avg_price_by_material(t: Tables, floor: int = 2) -> DataFrame:
    """Mean asking price per building material on a floor, to 2 decimals."""
    return (
        t.listings.filter(F.col("floor") == floor)
        .join(named(t.materials, "material"), "material_id")
        .groupBy("material")
        .agg(round_half_up(F.avg("cost"), 2).alias("avg_cost"))
    )


AVG_PRICE_BY_MATERIAL_SQL = """
SELECT m.name AS material, round(avg(l.cost)::DECIMAL(38,10), 2)::DOUBLE AS avg_cost
FROM listings l JOIN materials m ON m.id = l.material_id
WHERE l.floor = 2 GROUP BY m.name
"""


def _of_type(t: Tables, type_name: str | None) -> DataFrame:
    return t.listings.filter(id_filter("type_id", t.ids_named("property_types", type_name)))


def max_price_by_district(t: Tables, type_name: str = "Квартира") -> DataFrame:
    """Highest asking price per district for one property type."""
    return (
        _of_type(t, type_name)
        .join(named(t.districts, "district"), "district_id")
        .groupBy("district").agg(F.max("cost").alias("max_cost"))
    )


MAX_PRICE_BY_DISTRICT_SQL = """
SELECT d.name AS district, max(l.cost) AS max_cost
FROM listings l JOIN districts d ON d.id = l.district_id JOIN property_types p ON p.id = l.type_id
WHERE p.name = 'Квартира' GROUP BY d.name
"""


def _realtor_names(t: Tables, *cols: str) -> DataFrame:
    return broadcast_within(t, "realtors", t.realtors.select(F.col("id").alias("realtor_id"), *cols))


def sales_count_by_realtor(t: Tables, type_name: str = "Квартира") -> DataFrame:
    """Number of (distinct) deals on listings of a type per realtor id, with the given name."""
    listings = _of_type(t, type_name).select(F.col("id").alias("object_id"))
    per_realtor = (
        t.unique_deals()
        .join(listings, "object_id", "left_semi")
        .groupBy("realtor_id")
        .agg(F.count(F.lit(1)).alias("n_sales"))
    )
    return per_realtor.join(_realtor_names(t, "f_name"), "realtor_id").select(
        "realtor_id", "f_name", "n_sales"
    )


SALES_COUNT_BY_REALTOR_SQL = """
SELECT r.id AS realtor_id, r.f_name, count(*) AS n_sales
FROM (SELECT DISTINCT * FROM deals) d
JOIN listings l ON l.id = d.object_id
JOIN property_types p ON p.id = l.type_id
JOIN realtors r ON r.id = d.realtor_id
WHERE p.name = 'Квартира' GROUP BY r.id, r.f_name
"""


def total_price_by_district(t: Tables, type_name: str = "Апартаменты") -> DataFrame:
    """Sum of asking prices per district for one property type."""
    return (
        _of_type(t, type_name)
        .join(named(t.districts, "district"), "district_id")
        .groupBy("district").agg(F.sum("cost").alias("total_cost"))
    )


TOTAL_PRICE_BY_DISTRICT_SQL = """
SELECT d.name AS district, sum(l.cost) AS total_cost
FROM listings l JOIN districts d ON d.id = l.district_id JOIN property_types p ON p.id = l.type_id
WHERE p.name = 'Апартаменты' GROUP BY d.name
"""


def avg_price_by_type(t: Tables, above: float = 30, below: float = 50) -> DataFrame:
    """Mean asking price per type for listings with above < square < below."""
    return (
        t.listings.filter((F.col("square") > above) & (F.col("square") < below))
        .join(named(t.property_types, "type"), "type_id")
        .groupBy("type").agg(F.avg("cost").alias("avg_cost"))
    )


AVG_PRICE_BY_TYPE_SQL = """
SELECT p.name AS type, avg(l.cost) AS avg_cost
FROM listings l JOIN property_types p ON p.id = l.type_id
WHERE l.square > 30 AND l.square < 50 GROUP BY p.name
"""


def rating_sums_per_listing(ratings: DataFrame, *keys: str) -> DataFrame:
    """Sum, count, max and min of non-NULL scores per listing (and further keys)."""
    return ratings.groupBy("object_id", *keys).agg(
        F.sum("rate").alias("rate_sum"),
        F.count("rate").alias("rate_n"),
        F.max("rate").alias("rate_max"),
        F.min("rate").alias("rate_min"),
    )


def names_unique(t: Tables, lookup: str) -> bool:
    """Whether no two rows of a fixed-size lookup share a name (read from its cached rows)."""
    names = [n for _, n in t.lookup_rows(lookup)]
    return len(names) == len(set(names))


def criterion_sums(t: Tables, ratings: DataFrame) -> tuple[DataFrame, bool]:
    """Per (listing, criterion name) rating sums, and whether they still need re-grouping.

    Ratings are aggregated per (listing, criterion id) first.  When criterion
    names are unique, each such group is already one (listing, name) group
    and no second shuffle is needed.
    """
    sums = rating_sums_per_listing(ratings, "parameter_id").join(
        named(t.criteria, "criterion"), F.col("parameter_id") == F.col("criterion_id")
    )
    return sums, not names_unique(t, "criteria")


def criterion_means(t: Tables, ratings: DataFrame) -> DataFrame:
    """(object_id, criterion, avg_rate): mean non-NULL score per listing and criterion name."""
    sums, regroup = criterion_sums(t, ratings)
    if regroup:
        return sums.groupBy("object_id", "criterion").agg(
            ratio(F.sum("rate_sum"), F.sum("rate_n")).alias("avg_rate")
        )
    return sums.select("object_id", "criterion", ratio("rate_sum", "rate_n").alias("avg_rate"))


def totals_by_name(
    per_id: DataFrame, t: Tables, lookup: str, alias: str, **totals: str
) -> DataFrame:
    """Per-id partial totals of a fixed-size lookup's ids, attached to the lookup's names.

    ``totals`` maps each output column to a summable column of ``per_id``
    (which has one row per ``<alias>_id``).  Only when two ids share a name
    are their totals summed in a second, tiny aggregation.
    """
    attached = per_id.join(named(t.table(lookup), alias), f"{alias}_id")
    if names_unique(t, lookup):
        return attached.select(alias, *[F.col(src).alias(out) for out, src in totals.items()])
    return attached.groupBy(alias).agg(*[F.sum(src).alias(out) for out, src in totals.items()])


def avg_rating_by_district(t: Tables) -> DataFrame:
    """Mean over all rating rows of a district's listings (not a mean of listing means)."""
    listings = t.listings.select(F.col("id").alias("object_id"), "district_id")
    return (
        rating_sums_per_listing(t.ratings)
        .join(listings, "object_id")
        .join(named(t.districts, "district"), "district_id")
        .groupBy("district")
        .agg(ratio(F.sum("rate_sum"), F.sum("rate_n")).alias("avg_rate"))
    )


AVG_RATING_BY_DISTRICT_SQL = """
SELECT d.name AS district, avg(r.rate) AS avg_rate
FROM ratings r JOIN listings l ON l.id = r.object_id JOIN districts d ON d.id = l.district_id
GROUP BY d.name
"""


def revenue_by_realtor(
    t: Tables,
    type_name: str = "Апартаменты",
    after: str = "2010-09-20",
    before: str = "2018-09-20",
) -> DataFrame:
    """Sum of sale prices per realtor for one type, sale date strictly inside the window."""
    lo, hi = dt.date.fromisoformat(after), dt.date.fromisoformat(before)
    listings = _of_type(t, type_name).select(F.col("id").alias("object_id"))
    per_realtor = (
        t.unique_deals()
        .filter((F.col("sale_date") > F.lit(lo)) & (F.col("sale_date") < F.lit(hi)))
        .join(listings, "object_id", "left_semi")
        .groupBy("realtor_id")
        .agg(F.sum("cost").alias("revenue"))
    )
    return per_realtor.join(_realtor_names(t, "s_name", "f_name", "t_name"), "realtor_id").select(
        "realtor_id", "s_name", "f_name", "t_name", "revenue"
    )


REVENUE_BY_REALTOR_SQL = """
SELECT r.id AS realtor_id, r.s_name, r.f_name, r.t_name, sum(d.cost) AS revenue
FROM (SELECT DISTINCT * FROM deals) d
JOIN listings l ON l.id = d.object_id
JOIN property_types p ON p.id = l.type_id
JOIN realtors r ON r.id = d.realtor_id
WHERE p.name = 'Апартаменты' AND d.sale_date > DATE '2010-09-20' AND d.sale_date < DATE '2018-09-20'
GROUP BY r.id, r.s_name, r.f_name, r.t_name
"""


def avg_rating_by_object_criterion(t: Tables) -> DataFrame:
    """Mean score per (listing, criterion name), for existing listings and criteria.

    Ratings are averaged before the join, so a listing with very many brings few rows to it.
    """
    listings = t.listings.select(F.col("id").alias("object_id"))
    return (
        criterion_means(t, t.ratings).join(listings, "object_id", "left_semi")
        .orderBy("object_id", "criterion")
    )


AVG_RATING_BY_OBJECT_CRITERION_SQL = """
SELECT r.object_id, c.name AS criterion, avg(r.rate) AS avg_rate
FROM ratings r JOIN listings l ON l.id = r.object_id JOIN criteria c ON c.id = r.parameter_id
GROUP BY r.object_id, c.name ORDER BY r.object_id
"""


def avg_area_by_district(t: Tables) -> DataFrame:
    """Mean listing square per district name, all types, to 2 decimals."""
    per_id = t.listings.groupBy("district_id").agg(
        F.sum("square").alias("s"), F.count("square").alias("n")
    )
    return totals_by_name(per_id, t, "districts", "district", s="s", n="n").select(
        "district", round_half_up(ratio("s", "n"), 2).alias("avg_square")
    )


AVG_AREA_BY_DISTRICT_SQL = """
SELECT d.name AS district, round(avg(l.square)::DECIMAL(38,10), 2)::DOUBLE AS avg_square
FROM listings l JOIN districts d ON d.id = l.district_id GROUP BY d.name
"""


def rating_range_by_object_criterion(t: Tables) -> DataFrame:
    """Highest and lowest score per listing and criterion, with district and address."""
    listings = t.listings.select(F.col("id").alias("object_id"), "district_id", "address")
    sums, regroup = criterion_sums(t, t.ratings)
    located = sums.join(listings, "object_id").join(named(t.districts, "district"), "district_id")
    keys = ["object_id", "district", "address", "criterion"]
    if regroup:
        ranged = located.groupBy(*keys).agg(
            F.max("rate_max").alias("max_rate"), F.min("rate_min").alias("min_rate")
        )
    else:
        ranged = located.select(
            *keys, F.col("rate_max").alias("max_rate"), F.col("rate_min").alias("min_rate")
        )
    return ranged.orderBy(*keys)


RATING_RANGE_BY_OBJECT_CRITERION_SQL = """
SELECT l.id AS object_id, d.name AS district, l.address, c.name AS criterion,
       max(r.rate) AS max_rate, min(r.rate) AS min_rate
FROM ratings r
JOIN listings l ON l.id = r.object_id
JOIN districts d ON d.id = l.district_id
JOIN criteria c ON c.id = r.parameter_id
GROUP BY l.id, d.name, l.address, c.name
ORDER BY 1, 2, 3, 4
"""


def price_gap_count_by_rooms(t: Tables, gap: float = 10_000) -> DataFrame:
    """Deals per listing room count where |asking − sale price| exceeds ``gap``."""
    listings = t.listings.select(
        F.col("id").alias("object_id"), "rooms", F.col("cost").alias("asking")
    )
    return (
        t.unique_deals()
        .join(listings, "object_id")
        .filter(F.abs(F.col("asking") - F.col("cost")) > gap)
        .groupBy("rooms")
        .agg(F.count(F.lit(1)).alias("n_sales"))
    )


PRICE_GAP_COUNT_BY_ROOMS_SQL = """
SELECT l.rooms, count(*) AS n_sales
FROM (SELECT DISTINCT * FROM deals) d JOIN listings l ON l.id = d.object_id
WHERE abs(l.cost - d.cost) > 10000 GROUP BY l.rooms
"""
