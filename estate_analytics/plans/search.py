"""Listing searches and single-value aggregates.

Each function takes the table bundle plus the search parameters and returns
a DataFrame.  Name parameters match lookup names exactly; the matching ids
become literal predicates that reach the Parquet scan.  Ratings are reduced
per listing before they meet the listings, so the one listing that holds a
large share of all ratings never lands in a single join task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.exprs import ratio
from estate_analytics.operators.joins import (
    broadcast_within,
    id_filter,
    named,
)
from estate_analytics.sources.tables import Tables


def _listings_of(
    t: Tables,
    type_name: str | None = None,
    district: str | None = None,
    material: str | None = None,
) -> DataFrame:
    type_ids = t.ids_named("property_types", type_name)
    district_ids = t.ids_named("districts", district)
    material_ids = t.ids_named("materials", material)
    return t.listings.filter(
        id_filter("type_id", type_ids)
        & id_filter("district_id", district_ids)
        & id_filter("material_id", material_ids)
    )


def _realtor_ids(t: Tables, **names: str) -> DataFrame:
    cond = F.lit(True)
    for column, value in names.items():
        cond = cond & (F.col(column) == value)
    return broadcast_within(t, "realtors", t.realtors.filter(cond).select(F.col("id").alias("realtor_id")))


def on_sale_by_floor(t: Tables, floor: int = 2) -> DataFrame:
    """Listings on sale (status TRUE) on a floor, with their district's name."""
    listings = t.listings.filter((F.col("floor") == floor) & F.col("status"))
    return listings.join(named(t.districts, "district"), "district_id").select(
        "id", "address", "description", "list_date", "district"
    )


ON_SALE_BY_FLOOR_SQL = """
SELECT l.id, l.address, l.description, l.list_date, d.name AS district
FROM listings l JOIN districts d ON d.id = l.district_id
WHERE l.floor = 2 AND l.status = TRUE
"""


def listings_above_area(
    t: Tables, type_name: str = "Квартира", district: str = "Заречье", area: float = 30
) -> DataFrame:
    """Listings of a type in a district whose square is strictly above ``area``."""
    return _listings_of(t, type_name, district).filter(F.col("square") > area).select(
        "id", "address", "description"
    )


LISTINGS_ABOVE_AREA_SQL = """
SELECT l.id, l.address, l.description
FROM listings l
JOIN property_types p ON p.id = l.type_id
JOIN districts d ON d.id = l.district_id
WHERE p.name = 'Квартира' AND d.name = 'Заречье' AND l.square > 30
"""


def listings_above_rooms(
    t: Tables, type_name: str = "Дом", district: str = "Заречье", rooms: int = 2
) -> DataFrame:
    """Listings of a type in a district with more than ``rooms`` rooms."""
    return _listings_of(t, type_name, district).filter(F.col("rooms") > rooms).select(
        "id", "address", "floor", "rooms"
    )


LISTINGS_ABOVE_ROOMS_SQL = """
SELECT l.id, l.address, l.floor, l.rooms
FROM listings l
JOIN property_types p ON p.id = l.type_id
JOIN districts d ON d.id = l.district_id
WHERE p.name = 'Дом' AND d.name = 'Заречье' AND l.rooms > 2
"""


def listings_below_price(
    t: Tables,
    type_name: str = "Квартира",
    material: str = "Панель",
    floor: int = 2,
    price: float = 2_000_000,
) -> DataFrame:
    """Listings of a type and building material on a floor priced below ``price``."""
    return (
        _listings_of(t, type_name, material=material)
        .filter((F.col("floor") == floor) & (F.col("cost") < price))
        .select("id", "address", "description", "rooms")
    )


LISTINGS_BELOW_PRICE_SQL = """
SELECT l.id, l.address, l.description, l.rooms
FROM listings l
JOIN property_types p ON p.id = l.type_id
JOIN materials m ON m.id = l.material_id
WHERE p.name = 'Квартира' AND m.name = 'Панель' AND l.floor = 2 AND l.cost < 2000000
"""


def realtors_who_sold_rooms(t: Tables, rooms: int = 2) -> DataFrame:
    """Distinct three-part names of realtors who sold a listing with ``rooms`` rooms."""
    sold = (
        t.deals.select("object_id", "realtor_id")
        .join(t.listings.filter(F.col("rooms") == rooms).select(F.col("id").alias("object_id")),
              "object_id", "left_semi")
        .select("realtor_id")
        .distinct()
    )
    names = broadcast_within(
        t, "realtors",
        t.realtors.select(F.col("id").alias("realtor_id"), "s_name", "f_name", "t_name"),
    )
    return sold.join(names, "realtor_id").select("s_name", "f_name", "t_name").distinct()


REALTORS_WHO_SOLD_ROOMS_SQL = """
SELECT DISTINCT r.s_name, r.f_name, r.t_name
FROM realtors r JOIN deals d ON d.realtor_id = r.id JOIN listings l ON l.id = d.object_id
WHERE l.rooms = 2
"""


def sold_by_realtor_above(
    t: Tables, type_name: str = "Квартира", surname: str = "Рябинин", price: float = 2_000_000
) -> DataFrame:
    """Distinct (address, floor, rooms) of listings of a type sold above ``price`` by a surname."""
    sellers = _realtor_ids(t, s_name=surname)
    sold = (
        t.deals.filter(F.col("cost") > price)
        .join(sellers, "realtor_id", "left_semi")
        .select(F.col("object_id").alias("id"))
        .distinct()
    )
    return (
        _listings_of(t, type_name)
        .join(sold, "id", "left_semi")
        .select("address", "floor", "rooms")
        .distinct()
    )


SOLD_BY_REALTOR_ABOVE_SQL = """
SELECT DISTINCT l.address, l.floor, l.rooms
FROM listings l
JOIN property_types p ON p.id = l.type_id
JOIN deals d ON d.object_id = l.id
JOIN realtors r ON r.id = d.realtor_id
WHERE p.name = 'Квартира' AND d.cost > 2000000 AND r.s_name = 'Рябинин'
"""


def listings_rated_on(
    t: Tables, rooms: int = 2, criterion: str = "Условия для детей"
) -> DataFrame:
    """Distinct (address, district, type) of listings with ``rooms`` rated on a criterion."""
    rated = (
        t.ratings.filter(id_filter("parameter_id", t.ids_named("criteria", criterion)))
        .select(F.col("object_id").alias("id"))
        .distinct()
    )
    listings = t.listings.filter(F.col("rooms") == rooms).join(rated, "id", "left_semi")
    return (
        listings.join(named(t.districts, "district"), "district_id")
        .join(named(t.property_types, "type"), "type_id")
        .select("address", "district", "type")
        .distinct()
    )


LISTINGS_RATED_ON_SQL = """
SELECT DISTINCT l.address, d.name AS district, p.name AS type
FROM listings l
JOIN districts d ON d.id = l.district_id
JOIN property_types p ON p.id = l.type_id
JOIN ratings r ON r.object_id = l.id
JOIN criteria c ON c.id = r.parameter_id
WHERE l.rooms = 2 AND c.name = 'Условия для детей'
"""


def price_gap_by_floor(t: Tables, floor: int = 2) -> DataFrame:
    """Per sale of a listing on ``floor``: asking minus sale price and the realtor's names."""
    listings = t.listings.filter(F.col("floor") == floor).select(
        F.col("id").alias("object_id"), "address", F.col("cost").alias("asking")
    )
    realtors = broadcast_within(t, "realtors", t.realtors.select(
        F.col("id").alias("realtor_id"), "f_name", "s_name", "t_name"
    ))
    return (
        t.unique_deals()
        .join(listings, "object_id")
        .join(realtors, "realtor_id")
        .select(
            F.col("id").alias("deal_id"),
            "address",
            (F.col("asking") - F.col("cost")).alias("gap"),
            "f_name",
            "s_name",
            "t_name",
        )
    )


PRICE_GAP_BY_FLOOR_SQL = """
SELECT d.id AS deal_id, l.address, l.cost - d.cost AS gap, r.f_name, r.s_name, r.t_name
FROM (SELECT DISTINCT * FROM deals) d
JOIN listings l ON l.id = d.object_id
JOIN realtors r ON r.id = d.realtor_id
WHERE l.floor = 2
"""


def avg_price_for_layout(
    t: Tables, type_name: str = "Дом", rooms: int = 2, area: float = 30
) -> DataFrame:
    """Mean asking price of listings of a type with exactly ``rooms`` rooms and ``area`` m²."""
    return (
        _listings_of(t, type_name)
        .filter((F.col("rooms") == rooms) & (F.col("square") == area))
        .agg(F.avg("cost").alias("avg_cost"))
    )


AVG_PRICE_FOR_LAYOUT_SQL = """
SELECT avg(l.cost) AS avg_cost
FROM listings l JOIN property_types p ON p.id = l.type_id
WHERE p.name = 'Дом' AND l.rooms = 2 AND l.square = 30
"""


def max_sale_by_realtor(t: Tables, surname: str = "Рябинин") -> DataFrame:
    """Highest sale price among deals by realtors with a surname (namesakes pooled)."""
    return (
        t.deals.join(_realtor_ids(t, s_name=surname), "realtor_id", "left_semi")
        .agg(F.max("cost").alias("max_cost"))
    )


MAX_SALE_BY_REALTOR_SQL = """
SELECT max(d.cost) AS max_cost
FROM deals d JOIN realtors r ON r.id = d.realtor_id
WHERE r.s_name = 'Рябинин'
"""


def _deals_on_type_between(
    t: Tables, type_name: str, after: str, before: str, unique: bool = False
) -> DataFrame:
    lo, hi = dt.date.fromisoformat(after), dt.date.fromisoformat(before)
    deals = t.unique_deals() if unique else t.deals
    deals = deals.filter((F.col("sale_date") > F.lit(lo)) & (F.col("sale_date") < F.lit(hi)))
    listings = _listings_of(t, type_name).select(
        F.col("id").alias("object_id"), F.col("square").alias("l_square")
    )
    return deals.join(listings, "object_id")


def min_sale_in_period(
    t: Tables, type_name: str = "Квартира", after: str = "2017-10-20", before: str = "2017-10-25"
) -> DataFrame:
    """Lowest sale price of listings of a type sold strictly between two dates."""
    return _deals_on_type_between(t, type_name, after, before).agg(
        F.min("cost").alias("min_cost")
    )


MIN_SALE_IN_PERIOD_SQL = """
SELECT min(d.cost) AS min_cost
FROM deals d JOIN listings l ON l.id = d.object_id JOIN property_types p ON p.id = l.type_id
WHERE p.name = 'Квартира' AND d.sale_date > DATE '2017-10-20' AND d.sale_date < DATE '2017-10-25'
"""


def avg_price_in_district(t: Tables, district: str = "Заречье") -> DataFrame:
    """Mean asking price of the listings in a district, all types and statuses."""
    return _listings_of(t, district=district).agg(F.avg("cost").alias("avg_cost"))


AVG_PRICE_IN_DISTRICT_SQL = """
SELECT avg(l.cost) AS avg_cost
FROM listings l JOIN districts d ON d.id = l.district_id
WHERE d.name = 'Заречье'
"""


def avg_price_by_build(
    t: Tables, type_name: str = "Квартира", material: str = "Панель", rooms: int = 2
) -> DataFrame:
    """Mean asking price of listings of a type, building material and room count."""
    return (
        _listings_of(t, type_name, material=material)
        .filter(F.col("rooms") == rooms)
        .agg(F.avg("cost").alias("avg_cost"))
    )


AVG_PRICE_BY_BUILD_SQL = """
SELECT avg(l.cost) AS avg_cost
FROM listings l
JOIN property_types p ON p.id = l.type_id
JOIN materials m ON m.id = l.material_id
WHERE p.name = 'Квартира' AND m.name = 'Панель' AND l.rooms = 2
"""


def _rating_sums(t: Tables, criterion: str | None) -> DataFrame:
    """Per listing: sum and count of non-NULL scores on a criterion (pre-aggregated)."""
    return (
        t.ratings.filter(id_filter("parameter_id", t.ids_named("criteria", criterion)))
        .groupBy("object_id")
        .agg(F.sum("rate").alias("rate_sum"), F.count("rate").alias("rate_n"))
    )


def avg_rating_for_type(
    t: Tables, type_name: str = "Квартира", criterion: str = "Условия для детей"
) -> DataFrame:
    """Mean score on a criterion over all rating rows of listings of a type."""
    listings = _listings_of(t, type_name).select(F.col("id").alias("object_id"))
    return (
        _rating_sums(t, criterion)
        .join(listings, "object_id")
        .agg(ratio(F.sum("rate_sum"), F.sum("rate_n")).alias("avg_rate"))
    )


AVG_RATING_FOR_TYPE_SQL = """
SELECT avg(r.rate) AS avg_rate
FROM ratings r
JOIN criteria c ON c.id = r.parameter_id
JOIN listings l ON l.id = r.object_id
JOIN property_types p ON p.id = l.type_id
WHERE p.name = 'Квартира' AND c.name = 'Условия для детей'
"""


def avg_rating_sold_by(
    t: Tables,
    type_name: str = "Квартира",
    criterion: str = "Условия для детей",
    first_name: str = "Глеб",
) -> DataFrame:
    """Mean score over (rating, deal) pairs on one listing: each rating weighs once per deal.

    The pairs are never built: per listing, the rating sum and count are
    multiplied by the number of matching deals.
    """
    sellers = _realtor_ids(t, f_name=first_name)
    deal_counts = (
        t.unique_deals()
        .join(sellers, "realtor_id", "left_semi")
        .groupBy("object_id")
        .agg(F.count(F.lit(1)).alias("n_deals"))
    )
    listings = _listings_of(t, type_name).select(F.col("id").alias("object_id"))
    return (
        _rating_sums(t, criterion)
        .join(deal_counts, "object_id")
        .join(listings, "object_id")
        .agg(
            ratio(
                F.sum(F.col("rate_sum") * F.col("n_deals")),
                F.sum(F.col("rate_n") * F.col("n_deals")),
            ).alias("avg_rate")
        )
    )


AVG_RATING_SOLD_BY_SQL = """
SELECT avg(r.rate) AS avg_rate
FROM ratings r
JOIN criteria c ON c.id = r.parameter_id
JOIN listings l ON l.id = r.object_id
JOIN property_types p ON p.id = l.type_id
JOIN (SELECT DISTINCT * FROM deals) d ON d.object_id = l.id
JOIN realtors re ON re.id = d.realtor_id
WHERE p.name = 'Квартира' AND c.name = 'Условия для детей' AND re.f_name = 'Глеб'
"""


def avg_sale_ppm_in_period(
    t: Tables, type_name: str = "Квартира", after: str = "2017-10-20", before: str = "2017-10-25"
) -> DataFrame:
    """Mean of sale price / listing square for deals of a type strictly between two dates."""
    return _deals_on_type_between(t, type_name, after, before, unique=True).agg(
        F.avg(ratio("cost", "l_square")).alias("avg_ppm")
    )


AVG_SALE_PPM_IN_PERIOD_SQL = """
SELECT avg(d.cost / NULLIF(l.square, 0)) AS avg_ppm
FROM (SELECT DISTINCT * FROM deals) d
JOIN listings l ON l.id = d.object_id
JOIN property_types p ON p.id = l.type_id
WHERE p.name = 'Квартира' AND d.sale_date > DATE '2017-10-20' AND d.sale_date < DATE '2017-10-25'
"""


def max_sale_ppm(t: Tables, type_name: str = "Квартира", district: str = "Заречье") -> DataFrame:
    """Largest deal cost / listing square over every (listing, deal) pair, joined on nothing.

    The product is never formed.  For a fixed area s the best deal is the
    highest cost when s > 0 and the lowest when s < 0, and the best area is
    then the one nearest to or farthest from zero, depending on signs.  So six
    extremes, one pass over each table, give the same value as the product.
    """
    deals = t.deals.filter(F.col("cost").isNotNull()).agg(
        F.max("cost").alias("c_max"), F.min("cost").alias("c_min")
    )
    sq = F.col("square")
    areas = _listings_of(t, type_name, district).agg(
        F.min(F.when(sq > 0, sq)).alias("pos_min"),
        F.max(F.when(sq > 0, sq)).alias("pos_max"),
        F.max(F.when(sq < 0, sq)).alias("neg_max"),
        F.min(F.when(sq < 0, sq)).alias("neg_min"),
    )
    both = deals.unionByName(areas, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("c_max", "c_min", "pos_min", "pos_max", "neg_max", "neg_min")]
    )
    c_max, c_min = F.col("c_max"), F.col("c_min")
    over_pos = F.when(c_max >= 0, c_max / F.col("pos_min")).otherwise(c_max / F.col("pos_max"))
    over_neg = F.when(c_min <= 0, c_min / F.col("neg_max")).otherwise(c_min / F.col("neg_min"))
    return both.select(F.greatest(over_pos, over_neg).alias("max_ppm"))


MAX_SALE_PPM_SQL = """
SELECT max(d.cost / NULLIF(l.square, 0)) AS max_ppm
FROM listings l
JOIN property_types p ON p.id = l.type_id
JOIN districts di ON di.id = l.district_id
CROSS JOIN deals d
WHERE p.name = 'Квартира' AND di.name = 'Заречье'
"""


def max_sale_ppm_on_listing(
    t: Tables, type_name: str = "Квартира", district: str = "Заречье"
) -> DataFrame:
    """Largest sale price / area over deals of listings of a type in a district, each deal
    divided by its own listing's area."""
    listings = _listings_of(t, type_name, district).select(
        F.col("id").alias("object_id"), F.col("square").alias("l_square")
    )
    return t.deals.join(listings, "object_id").agg(
        F.max(ratio("cost", "l_square")).alias("max_ppm")
    )


MAX_SALE_PPM_ON_LISTING_SQL = """
SELECT max(d.cost / NULLIF(l.square, 0)) AS max_ppm
FROM deals d
JOIN listings l ON l.id = d.object_id
JOIN property_types p ON p.id = l.type_id
JOIN districts di ON di.id = l.district_id
WHERE p.name = 'Квартира' AND di.name = 'Заречье'
"""


def count_sold_by(t: Tables, first_name: str = "Мирон") -> DataFrame:
    """Number of (distinct) deals made by realtors with a given first name."""
    return (
        t.unique_deals()
        .join(_realtor_ids(t, f_name=first_name), "realtor_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("n_sales"))
    )


COUNT_SOLD_BY_SQL = """
SELECT count(*) AS n_sales
FROM (SELECT DISTINCT * FROM deals) d JOIN realtors r ON r.id = d.realtor_id
WHERE r.f_name = 'Мирон'
"""


def max_area_sold_above(t: Tables, price: float = 10_000_000) -> DataFrame:
    """Largest square of a listing with at least one deal above ``price``."""
    sold = t.deals.filter(F.col("cost") > price).select(F.col("object_id").alias("id")).distinct()
    return t.listings.join(sold, "id", "left_semi").agg(F.max("square").alias("max_square"))


MAX_AREA_SOLD_ABOVE_SQL = """
SELECT max(l.square) AS max_square
FROM listings l
WHERE l.id IN (SELECT object_id FROM deals WHERE cost > 10000000)
"""


def max_price_gap(t: Tables, type_name: str = "Квартира") -> DataFrame:
    """Largest signed asking minus sale price over deals of listings of a type."""
    listings = _listings_of(t, type_name).select(
        F.col("id").alias("object_id"), F.col("cost").alias("asking")
    )
    return t.deals.join(listings, "object_id").agg(
        F.max(F.col("asking") - F.col("cost")).alias("max_gap")
    )


MAX_PRICE_GAP_SQL = """
SELECT max(l.cost - d.cost) AS max_gap
FROM deals d JOIN listings l ON l.id = d.object_id JOIN property_types p ON p.id = l.type_id
WHERE p.name = 'Квартира'
"""
