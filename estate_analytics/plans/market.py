"""Comparative and calendar reports: listings against district means, busy and
idle realtors, yearly counts, grades and recent sales.

District means are aggregated first; the aggregate has one row per district
id, is broadcast after a size check, and the listings are compared with it
in the same stage that scans them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.exprs import in_years, ppm, ratio, round_half_up, whole_months
from estate_analytics.operators.joins import broadcast_if_small, broadcast_within, id_filter, named
from estate_analytics.plans.reports import criterion_means, rating_sums_per_listing, totals_by_name
from estate_analytics.sources.tables import Tables, per_listing


def _district_mean_ppm(listings: DataFrame) -> DataFrame:
    return broadcast_if_small(
        listings.filter(F.col("district_id").isNotNull())
        .groupBy("district_id")
        .agg(F.avg("ppm").alias("mean_ppm"))
    )


def below_district_ppm(t: Tables, type_name: str | None = None) -> DataFrame:
    """Listings whose price per m² is strictly below their district's mean (a mean of ratios)."""
    listings = t.listings.filter(id_filter("type_id", t.ids_named("property_types", type_name)))
    listings = listings.select("id", "address", "district_id", ppm().alias("ppm"))
    return (
        listings.join(_district_mean_ppm(listings), "district_id")
        .filter(F.col("ppm") < F.col("mean_ppm"))
        .select("id", "address")
    )


BELOW_DISTRICT_PPM_SQL = """
WITH p AS (SELECT id, address, district_id, cost / NULLIF(square, 0) AS ppm FROM listings),
m AS (SELECT district_id, avg(ppm) AS mean_ppm FROM p WHERE district_id IS NOT NULL GROUP BY 1)
SELECT p.id, p.address FROM p JOIN m ON m.district_id = p.district_id WHERE p.ppm < m.mean_ppm
"""


def below_district_ppm_for_type(t: Tables, type_name: str = "Квартира") -> DataFrame:
    """As below_district_ppm, with both the means and the candidates limited to one type."""
    return below_district_ppm(t, type_name)


BELOW_DISTRICT_PPM_FOR_TYPE_SQL = """
WITH p AS (
  SELECT l.id, l.address, l.district_id, l.cost / NULLIF(l.square, 0) AS ppm
  FROM listings l JOIN property_types t ON t.id = l.type_id WHERE t.name = 'Квартира'),
m AS (SELECT district_id, avg(ppm) AS mean_ppm FROM p WHERE district_id IS NOT NULL GROUP BY 1)
SELECT p.id, p.address FROM p JOIN m ON m.district_id = p.district_id WHERE p.ppm < m.mean_ppm
"""


def _deals_per_district(t: Tables, deals: DataFrame) -> DataFrame:
    listings = t.listings.select(F.col("id").alias("object_id"), "district_id")
    return deals.select("object_id").join(listings, "object_id").groupBy("district_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def busy_districts(t: Tables, more_than: int = 5) -> DataFrame:
    """Districts whose listings have more than ``more_than`` deals in total."""
    per_id = _deals_per_district(t, t.unique_deals())
    return totals_by_name(per_id, t, "districts", "district", n_sales="n").filter(
        F.col("n_sales") > more_than
    )


BUSY_DISTRICTS_SQL = """
SELECT di.name AS district, count(*) AS n_sales
FROM (SELECT DISTINCT * FROM deals) d
JOIN listings l ON l.id = d.object_id JOIN districts di ON di.id = l.district_id
GROUP BY di.name HAVING count(*) > 5
"""


def well_rated_addresses(t: Tables, type_name: str = "Квартира", above: float = 3.5) -> DataFrame:
    """(district, address) groups of one type whose mean rating exceeds ``above``."""
    listings = t.listings.filter(
        id_filter("type_id", t.ids_named("property_types", type_name))
    ).select(F.col("id").alias("object_id"), "district_id", "address")
    return (
        rating_sums_per_listing(t.ratings)
        .join(listings, "object_id")
        .join(named(t.districts, "district"), "district_id")
        .groupBy("district", "address")
        .agg(ratio(F.sum("rate_sum"), F.sum("rate_n")).alias("avg_rate"))
        .filter(F.col("avg_rate") > above)
    )


WELL_RATED_ADDRESSES_SQL = """
SELECT di.name AS district, l.address, avg(r.rate) AS avg_rate
FROM ratings r
JOIN listings l ON l.id = r.object_id
JOIN property_types p ON p.id = l.type_id
JOIN districts di ON di.id = l.district_id
WHERE p.name = 'Квартира'
GROUP BY di.name, l.address HAVING avg(r.rate) > 3.5
"""


def low_volume_realtors(t: Tables, fewer_than: int = 300) -> DataFrame:
    """Realtor name triples (namesakes pooled) with fewer than ``fewer_than`` deals."""
    per_realtor = t.unique_deals().groupBy("realtor_id").agg(F.count(F.lit(1)).alias("n"))
    names = broadcast_within(
        t, "realtors", t.realtors.select(F.col("id").alias("realtor_id"), "s_name", "f_name", "t_name")
    )
    return (
        per_realtor.join(names, "realtor_id")
        .groupBy("s_name", "f_name", "t_name")
        .agg(F.sum("n").alias("n_sales"))
        .filter(F.col("n_sales") < fewer_than)
    )


LOW_VOLUME_REALTORS_SQL = """
SELECT r.s_name, r.f_name, r.t_name, count(*) AS n_sales
FROM (SELECT DISTINCT * FROM deals) d JOIN realtors r ON r.id = d.realtor_id
GROUP BY r.s_name, r.f_name, r.t_name HAVING count(*) < 300
"""


def years_by_listing_count(t: Tables, above: int = 100, below: int = 50_000) -> DataFrame:
    """Listing years whose count of new listings lies strictly between the bounds."""
    return (
        t.listings.groupBy(F.year("list_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_listings"))
        .filter((F.col("n_listings") > above) & (F.col("n_listings") < below))
        .orderBy("year")
    )


YEARS_BY_LISTING_COUNT_SQL = """
SELECT CAST(year(list_date) AS INTEGER) AS year, count(*) AS n_listings
FROM listings GROUP BY 1 HAVING count(*) > 100 AND count(*) < 50000 ORDER BY 1
"""


def idle_realtors(t: Tables, as_of: str = "2022-12-01") -> DataFrame:
    """Realtors with no deal in the year of ``as_of``, with NOT IN semantics.

    If any deal of that year has a NULL realtor_id, NOT IN is unknown for
    every realtor and the result is empty.  The anti join runs on the
    distinct ids; the NULL test is a one-row subquery.
    """
    year = dt.date.fromisoformat(as_of[:10]).year
    in_year = t.deals.filter(
        (F.col("sale_date") >= F.lit(dt.date(year, 1, 1)))
        & (F.col("sale_date") < F.lit(dt.date(year + 1, 1, 1)))
    ).select(F.col("realtor_id").alias("id"))
    sold = in_year.filter(F.col("id").isNotNull()).distinct()
    has_null = in_year.filter(F.col("id").isNull()).exists()
    return (
        t.realtors.join(sold, "id", "left_anti")
        .filter(~has_null)
        .select("id", "s_name", "f_name", "t_name")
    )


IDLE_REALTORS_SQL = """
SELECT id, s_name, f_name, t_name FROM realtors
WHERE id NOT IN (SELECT realtor_id FROM deals WHERE year(sale_date) = 2022)
"""


def spacious_districts(t: Tables, above: float = 65) -> DataFrame:
    """District names whose listings' mean square exceeds ``above``."""
    per_id = t.listings.groupBy("district_id").agg(
        F.sum("square").alias("s"), F.count("square").alias("n")
    )
    return (
        totals_by_name(per_id, t, "districts", "district", s="s", n="n")
        .filter(ratio("s", "n") > above)
        .select("district")
    )


SPACIOUS_DISTRICTS_SQL = """
SELECT d.name AS district FROM listings l JOIN districts d ON d.id = l.district_id
GROUP BY d.name HAVING avg(l.square) > 65
"""


def productive_years(
    t: Tables,
    s_name: str = "Рябинин",
    f_name: str = "Мирон",
    t_name: str = "Романович",
    more_than: int = 2,
) -> DataFrame:
    """Years in which the named realtor(s) made more than ``more_than`` deals."""
    who = broadcast_within(
        t, "realtors", t.realtors.filter(
            (F.col("s_name") == s_name) & (F.col("f_name") == f_name) & (F.col("t_name") == t_name)
        ).select(F.col("id").alias("realtor_id"))
    )
    return (
        t.unique_deals()
        .join(who, "realtor_id", "left_semi")
        .groupBy(F.year("sale_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_sales"))
        .filter(F.col("n_sales") > more_than)
    )


PRODUCTIVE_YEARS_SQL = """
SELECT CAST(year(d.sale_date) AS INTEGER) AS year, count(*) AS n_sales
FROM (SELECT DISTINCT * FROM deals) d JOIN realtors r ON r.id = d.realtor_id
WHERE r.s_name = 'Рябинин' AND r.f_name = 'Мирон' AND r.t_name = 'Романович'
GROUP BY 1 HAVING count(*) > 2
"""


def monthly_premiums(
    t: Tables, year: int = 2019, month: int = 5, rate: float = 0.15, above: float = 40_000
) -> DataFrame:
    """Realtors whose premium, ``rate`` × one month's sales, exceeds ``above``."""
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    per_realtor = (
        t.unique_deals()
        .filter((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end)))
        .groupBy("realtor_id")
        .agg((F.lit(rate) * F.sum("cost")).alias("premium"))
        .filter(F.col("premium") > above)
    )
    names = broadcast_within(
        t, "realtors", t.realtors.select(F.col("id").alias("realtor_id"), "s_name", "f_name", "t_name")
    )
    return per_realtor.join(names, "realtor_id").select(
        "realtor_id", "s_name", "f_name", "t_name", "premium"
    )


MONTHLY_PREMIUMS_SQL = """
SELECT r.id AS realtor_id, r.s_name, r.f_name, r.t_name, 0.15 * sum(d.cost) AS premium
FROM (SELECT DISTINCT * FROM deals) d JOIN realtors r ON r.id = d.realtor_id
WHERE year(d.sale_date) = 2019 AND month(d.sale_date) = 5
GROUP BY r.id, r.s_name, r.f_name, r.t_name HAVING 0.15 * sum(d.cost) > 40000
"""


def small_listing_counts(t: Tables, district: str = "Заречье") -> DataFrame:
    """Counts of one- and two-room listings in a district, labelled in words."""
    label = (
        F.when(F.col("rooms") == 1, F.lit("Однокомнатная"))
        .when(F.col("rooms") == 2, F.lit("Двухкомнатная"))
    )
    return (
        t.listings.filter(id_filter("district_id", t.ids_named("districts", district)))
        .filter(F.col("rooms").isin(1, 2))
        .groupBy(label.alias("label"))
        .agg(F.count(F.lit(1)).alias("n_listings"))
    )


SMALL_LISTING_COUNTS_SQL = """
SELECT CASE l.rooms WHEN 1 THEN 'Однокомнатная' ELSE 'Двухкомнатная' END AS label,
       count(*) AS n_listings
FROM listings l JOIN districts d ON d.id = l.district_id
WHERE d.name = 'Заречье' AND l.rooms IN (1, 2) GROUP BY 1
"""

# Grade thresholds on the mean score: (lower bound, grade, verdict), first match wins.
GRADES = [
    (9, "5 из 5", "превосходно"),
    (8, "4 из 5", "очень хорошо"),
    (7, "3 из 5", "хорошо"),
    (6, "2 из 5", "удовлетворительно"),
]
LOWEST_GRADE = ("1 из 5", "неудовлетворительно")


def _first_match(cases, default=None):
    """CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... ELSE default END."""
    expr = None
    for cond, value in cases:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr if default is None else expr.otherwise(F.lit(default))


@per_listing
def rating_grades(t: Tables) -> DataFrame:
    """Per (listing id, criterion name): mean score, five-point grade and verdict."""
    avg = F.col("avg_rate")
    grade = _first_match([(avg >= b, g) for b, g, _ in GRADES], LOWEST_GRADE[0])
    verdict = _first_match([(avg >= b, v) for b, _, v in GRADES], LOWEST_GRADE[1])
    return (
        criterion_means(t, t.ratings.filter(F.col("object_id").isNotNull()))
        .select(
            "object_id",
            "criterion",
            "avg_rate",
            grade.alias("grade"),
            verdict.alias("verdict"),
        )
    )


RATING_GRADES_SQL = """
WITH a AS (
  SELECT r.object_id, c.name AS criterion, avg(r.rate) AS avg_rate
  FROM ratings r JOIN criteria c ON c.id = r.parameter_id
  WHERE r.object_id IS NOT NULL GROUP BY 1, 2)
SELECT object_id, criterion, avg_rate,
  CASE WHEN avg_rate >= 9 THEN '5 из 5' WHEN avg_rate >= 8 THEN '4 из 5'
       WHEN avg_rate >= 7 THEN '3 из 5' WHEN avg_rate >= 6 THEN '2 из 5' ELSE '1 из 5' END AS grade,
  CASE WHEN avg_rate >= 9 THEN 'превосходно' WHEN avg_rate >= 8 THEN 'очень хорошо'
       WHEN avg_rate >= 7 THEN 'хорошо' WHEN avg_rate >= 6 THEN 'удовлетворительно'
       ELSE 'неудовлетворительно' END AS verdict
FROM a
"""

# Room type names by room_type_id, in the mapping the agency uses.
ROOM_TYPE_NAMES = {1: "Кухня", 2: "Гостиная", 3: "Туалет", 4: "Спальня"}


@per_listing
def room_breakdown(t: Tables) -> DataFrame:
    """Every room row with its room type's name (NULL for unknown types) and area."""
    label = _first_match([(F.col("room_type_id") == k, v) for k, v in ROOM_TYPE_NAMES.items()])
    return t.rooms.select("object_id", label.alias("label"), "square")


ROOM_BREAKDOWN_SQL = """
SELECT object_id,
  CASE room_type_id WHEN 1 THEN 'Кухня' WHEN 2 THEN 'Гостиная' WHEN 3 THEN 'Туалет'
                    WHEN 4 THEN 'Спальня' END AS label,
  square
FROM rooms
"""


def large_by_rooms_per_district(t: Tables, above: float = 40) -> DataFrame:
    """Per district, listings whose rooms' summed area exceeds ``above``."""
    large = (
        t.rooms.groupBy("object_id")
        .agg(F.sum("square").alias("total"))
        .filter(F.col("total") > above)
        .select(F.col("object_id").alias("id"))
    )
    per_id = (
        t.listings.select("id", "district_id")
        .join(large, "id", "left_semi")
        .groupBy("district_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return totals_by_name(per_id, t, "districts", "district", n_listings="n")


LARGE_BY_ROOMS_PER_DISTRICT_SQL = """
WITH s AS (SELECT object_id, sum(square) AS total FROM rooms GROUP BY object_id)
SELECT d.name AS district, count(*) AS n_listings
FROM s JOIN listings l ON l.id = s.object_id JOIN districts d ON d.id = l.district_id
WHERE s.total > 40 GROUP BY d.name
"""


def quick_sales(t: Tables, type_name: str = "Квартира", max_months: int = 4) -> DataFrame:
    """Deals on listings of a type made 1..max_months whole months after listing."""
    listings = t.listings.filter(
        id_filter("type_id", t.ids_named("property_types", type_name))
    ).select(F.col("id").alias("object_id"), "address", "list_date")
    return (
        t.unique_deals()
        .join(listings, "object_id")
        .filter(whole_months("list_date", "sale_date").between(1, max_months))
        .select(F.col("id").alias("deal_id"), "address")
    )


def _months_sql(a: str, b: str) -> str:
    fwd = (
        "((year({y}) - year({x})) * 12 + month({y}) - month({x}) "
        "- CASE WHEN day({y}) < day({x}) THEN 1 ELSE 0 END)"
    )
    return (
        f"CASE WHEN {b} >= {a} THEN {fwd.format(x=a, y=b)} ELSE -{fwd.format(x=b, y=a)} END"
    )


QUICK_SALES_SQL = f"""
SELECT d.id AS deal_id, l.address
FROM (SELECT DISTINCT * FROM deals) d
JOIN listings l ON l.id = d.object_id JOIN property_types p ON p.id = l.type_id
WHERE p.name = 'Квартира' AND {_months_sql('l.list_date', 'd.sale_date')} BETWEEN 1 AND 4
"""


def recent_bargains(t: Tables, as_of: str = "2023-12-01", max_months: int = 4) -> DataFrame:
    """Deals 1..max_months months old on listings priced below their district's flat mean."""
    flats = t.listings.filter(id_filter("type_id", t.ids_named("property_types", "Квартира")))
    means = _district_mean_ppm(flats.select("district_id", ppm().alias("ppm")))
    bargains = (
        t.listings.select("id", "address", "status", "district_id", ppm().alias("ppm"))
        .join(means, "district_id")
        .filter(F.col("ppm") < F.col("mean_ppm"))
        .select(F.col("id").alias("object_id"), "address", "status")
    )
    as_of_date = F.lit(dt.date.fromisoformat(as_of[:10]))
    label = F.when(F.col("status"), F.lit("в продаже")).when(~F.col("status"), F.lit("продано"))
    return (
        t.unique_deals()
        # The range of dates reaches the scan; the count of months then decides.
        .filter(F.col("sale_date").between(F.add_months(as_of_date, -max_months - 1), as_of_date))
        .filter(whole_months(F.col("sale_date"), as_of_date).between(1, max_months))
        .join(bargains, "object_id")
        .select(F.col("id").alias("deal_id"), "address", label.alias("label"))
    )


RECENT_BARGAINS_SQL = f"""
WITH m AS (
  SELECT l.district_id, avg(l.cost / NULLIF(l.square, 0)) AS mean_ppm
  FROM listings l JOIN property_types p ON p.id = l.type_id
  WHERE p.name = 'Квартира' GROUP BY 1)
SELECT d.id AS deal_id, l.address,
  CASE WHEN l.status THEN 'в продаже' WHEN NOT l.status THEN 'продано' END AS label
FROM (SELECT DISTINCT * FROM deals) d
JOIN listings l ON l.id = d.object_id
JOIN m ON m.district_id = l.district_id
WHERE l.cost / NULLIF(l.square, 0) < m.mean_ppm
  AND {_months_sql('d.sale_date', "DATE '2023-12-01'")} BETWEEN 1 AND 4
"""


def yoy_sales_by_district(
    t: Tables, prev: int = 2021, cur: int = 2022, relative_to: str = "cur"
) -> DataFrame:
    """Deals per district in two years and the change in percent of one year's count.

    The agency's report divides by the current year's count (``relative_to``
    "cur"); "prev" gives the usual growth relative to the previous year.
    """
    listings = t.listings.select(F.col("id").alias("object_id"), "district_id")
    year = F.year("sale_date")
    per_id = (
        t.unique_deals()
        .filter(in_years("sale_date", prev, cur))
        .select("object_id", year.alias("y"))
        .join(listings, "object_id")
        .groupBy("district_id")
        .agg(
            F.count_if(F.col("y") == prev).alias("p"),
            F.count_if(F.col("y") == cur).alias("c"),
        )
    )
    counts = totals_by_name(
        per_id, t, "districts", "district", prev_count="p", cur_count="c"
    ).filter((F.col("prev_count") > 0) & (F.col("cur_count") > 0))
    base = F.col("cur_count") if relative_to == "cur" else F.col("prev_count")
    change = (F.col("cur_count") - F.col("prev_count")) / base * 100
    return counts.select(
        "district",
        F.col("prev_count").cast("long").alias("prev_count"),
        F.col("cur_count").cast("long").alias("cur_count"),
        round_half_up(change, 0).alias("change_percent"),
    )


YOY_SALES_BY_DISTRICT_SQL = """
WITH c AS (
  SELECT di.name AS district,
         count(*) FILTER (WHERE year(d.sale_date) = 2021) AS prev_count,
         count(*) FILTER (WHERE year(d.sale_date) = 2022) AS cur_count
  FROM (SELECT DISTINCT * FROM deals) d
  JOIN listings l ON l.id = d.object_id JOIN districts di ON di.id = l.district_id
  GROUP BY di.name)
SELECT district, prev_count, cur_count,
  round(((cur_count - prev_count) / cur_count * 100)::DECIMAL(38,10), 0)::DOUBLE AS change_percent
FROM c WHERE prev_count > 0 AND cur_count > 0
"""


def yoy_sales_growth_by_district(t: Tables, prev: int = 2021, cur: int = 2022) -> DataFrame:
    """Year-over-year growth of deals per district, in percent of the previous year's count."""
    return yoy_sales_by_district(t, prev, cur, relative_to="prev").withColumnRenamed(
        "change_percent", "growth_percent"
    )


YOY_SALES_GROWTH_BY_DISTRICT_SQL = YOY_SALES_BY_DISTRICT_SQL.replace(
    "/ cur_count * 100", "/ prev_count * 100"
).replace("AS change_percent", "AS growth_percent")
