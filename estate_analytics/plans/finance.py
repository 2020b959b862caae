"""Parameterised calculations: currency, commission, payouts, sale terms,
mortgage and tax, sales mix.

Each calculation runs over every row in one job; to look at one listing or
realtor, filter the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.exprs import (
    in_years,
    join_names,
    join_text,
    leftover_days,
    ppm,
    ratio,
    round_half_up,
    whole_months,
)
from estate_analytics.operators.joins import broadcast_if_small, broadcast_within, id_filter, named
from estate_analytics.operators.lineage import materialize
from estate_analytics.plans.reports import criterion_means
from estate_analytics.sources.sinks import append_table
from estate_analytics.sources.tables import Tables, per_listing

# Fixed exchange rates: roubles per unit of the currency.
EXCHANGE_RATES = {"USD": 80, "EUR": 90}


@per_listing
def convert_prices(t: Tables, currency: str = "EUR") -> DataFrame:
    """Every listing's asking price in a foreign currency; unknown currencies are an error."""
    if currency not in EXCHANGE_RATES:
        raise ValueError(f"unknown currency {currency!r}; known: {sorted(EXCHANGE_RATES)}")
    return t.listings.select("id", (F.col("cost") / F.lit(EXCHANGE_RATES[currency])).alias("price"))


CONVERT_PRICES_SQL = "SELECT id, cost / 90 AS price FROM listings"


def _realtors_named(t: Tables, surname: str | None) -> DataFrame:
    return t.realtors if surname is None else t.realtors.filter(F.col("s_name") == surname)


def _pay_per_surname(t: Tables, s: float, r: float, start: str, end: str, surname: str | None) -> DataFrame:
    realtors = _realtors_named(t, surname)
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    per_realtor = (
        t.unique_deals()
        .filter(F.col("sale_date").between(F.lit(lo), F.lit(hi)))
        .groupBy("realtor_id")
        .agg(F.sum("cost").alias("total"))
    )
    names = broadcast_within(
        t, "realtors", realtors.filter(F.col("s_name").isNotNull()).select(
            F.col("id").alias("realtor_id"), "s_name"
        )
    )
    totals = per_realtor.join(names, "realtor_id").groupBy("s_name").agg(
        F.sum("total").alias("total")
    )
    surnames = realtors.filter(F.col("s_name").isNotNull()).select("s_name").distinct()
    return surnames.join(totals, "s_name", "left").select(
        "s_name", (F.lit(s) * F.col("total") + F.lit(r)).alias("pay")
    )


def commission_pay(
    t: Tables,
    s: float = 0.01,
    r: float = 20_000,
    start: str = "2022-01-01",
    end: str = "2022-12-31",
    surname: str | None = None,
) -> DataFrame:
    """Per surname: s × the period's sale value of all realtors of that surname + r."""
    return _pay_per_surname(t, s, r, start, end, surname)


COMMISSION_PAY_SQL = """
WITH tot AS (
  SELECT r.s_name, sum(d.cost) AS total
  FROM (SELECT DISTINCT * FROM deals) d JOIN realtors r ON r.id = d.realtor_id
  WHERE d.sale_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31' GROUP BY r.s_name)
SELECT n.s_name, 0.01 * tot.total + 20000 AS pay
FROM (SELECT DISTINCT s_name FROM realtors WHERE s_name IS NOT NULL) n
LEFT JOIN tot ON tot.s_name = n.s_name
"""


def record_commission(
    t: Tables,
    s: float = 0.01,
    r: float = 20_000,
    start: str = "2022-01-01",
    end: str = "2022-12-31",
    surname: str | None = None,
) -> DataFrame:
    """Salary rows for every realtor: the pooled commission of the realtor's surname.

    Month and year are those of ``start``.  ``record_commission_to`` appends
    the rows to the salary table; repeated runs add rows again.
    """
    first = dt.date.fromisoformat(start)
    pay = _pay_per_surname(t, s, r, start, end, surname)
    return (
        _realtors_named(t, surname).select(F.col("id").alias("realtor_id"), "s_name")
        .join(broadcast_if_small(pay), "s_name", "left")
        .select(
            "realtor_id",
            F.lit(first.month).cast("short").alias("month"),
            F.lit(first.year).cast("short").alias("year"),
            F.col("pay").alias("salary"),
        )
    )


RECORD_COMMISSION_SQL = """
WITH tot AS (
  SELECT r.s_name, sum(d.cost) AS total
  FROM (SELECT DISTINCT * FROM deals) d JOIN realtors r ON r.id = d.realtor_id
  WHERE d.sale_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31' GROUP BY r.s_name)
SELECT r.id AS realtor_id, CAST(1 AS SMALLINT) AS month, CAST(2022 AS SMALLINT) AS year,
       0.01 * tot.total + 20000 AS salary
FROM realtors r LEFT JOIN tot ON tot.s_name = r.s_name
"""


def record_commission_to(t: Tables, salary_path: str, **params) -> DataFrame:
    """Append this period's commission rows to the salary table at ``salary_path``."""
    rows = record_commission(t, **params)
    append_table(rows, salary_path)
    return rows


def salary_extremes(
    t: Tables, month: int = 1, year: int = 2022, salaries: DataFrame | None = None
) -> DataFrame:
    """Lowest and highest payout recorded for a month and year.

    ``salaries`` is the salary table; by default it is the one that
    record_commission builds with its default parameters.
    """
    salaries = salaries if salaries is not None else record_commission(t)
    return salaries.filter((F.col("month") == month) & (F.col("year") == year)).agg(
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary")
    )


SALARY_EXTREMES_SQL = """
WITH tot AS (
  SELECT r.s_name, sum(d.cost) AS total
  FROM (SELECT DISTINCT * FROM deals) d JOIN realtors r ON r.id = d.realtor_id
  WHERE d.sale_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31' GROUP BY r.s_name)
SELECT min(0.01 * tot.total + 20000) AS min_salary, max(0.01 * tot.total + 20000) AS max_salary
FROM realtors r LEFT JOIN tot ON tot.s_name = r.s_name
"""


@per_listing
def sale_change_and_term(t: Tables) -> DataFrame:
    """Per deal: percent difference from the asking price and signed months on the market."""
    listings = t.listings.select(
        F.col("id").alias("object_id"), F.col("cost").alias("asking"), "list_date"
    )
    return t.unique_deals().join(listings, "object_id").select(
        F.col("id").alias("deal_id"),
        "object_id",
        round_half_up((ratio("cost", "asking") - 1) * 100, 2).alias("diff_percent"),
        whole_months("list_date", "sale_date").alias("term_months"),
    )


def _months_sql(a: str, b: str) -> str:
    fwd = (
        "((year({y}) - year({x})) * 12 + month({y}) - month({x}) "
        "- CASE WHEN day({y}) < day({x}) THEN 1 ELSE 0 END)"
    )
    return f"CASE WHEN {b} >= {a} THEN {fwd.format(x=a, y=b)} ELSE -{fwd.format(x=b, y=a)} END"


SALE_CHANGE_AND_TERM_SQL = f"""
SELECT d.id AS deal_id, d.object_id,
  round(((d.cost / NULLIF(l.cost, 0) - 1) * 100)::DECIMAL(38,10), 2)::DOUBLE AS diff_percent,
  CAST({_months_sql('l.list_date', 'd.sale_date')} AS INTEGER) AS term_months
FROM (SELECT DISTINCT * FROM deals) d JOIN listings l ON l.id = d.object_id
"""

# Sale speed labels by t = 30·months + days on the market, first match wins.
SPEED_LABELS = [(90, "Очень быстро"), (180, "Быстро"), (360, "Долго")]
SLOWEST = "Очень долго"


@per_listing
def sale_speed(t: Tables) -> DataFrame:
    """Per listing, how fast its first sale (lowest deal id) followed the listing."""
    first_sale = t.deals.groupBy("object_id").agg(F.min_by("sale_date", "id").alias("sale_date"))
    joined = t.listings.select("id", "list_date").join(
        first_sale.withColumnRenamed("object_id", "id"), "id", "left"
    )
    d1, d2 = F.col("list_date"), F.col("sale_date")
    months = whole_months(d1, d2)
    term = months * 30 + leftover_days(d1, d2)
    very_fast, fast, slow = SPEED_LABELS
    message = (
        F.when(d1.isNull() | d2.isNull(), F.lit(None).cast("string"))
        .when((d2 < d1) | (term <= very_fast[0]), F.lit(very_fast[1]))
        .when(term < fast[0], F.lit(fast[1]))
        .when(term < slow[0], F.lit(slow[1]))
        .otherwise(F.lit(SLOWEST))
    )
    return joined.select("id", message.alias("message"), months.alias("sale_term"))


SALE_SPEED_SQL = f"""
WITH f AS (SELECT object_id, arg_min_null(sale_date, id) AS sale_date FROM deals GROUP BY object_id),
j AS (
  SELECT l.id, l.list_date AS d1, f.sale_date AS d2 FROM listings l LEFT JOIN f ON f.object_id = l.id),
k AS (
  SELECT id, d1, d2, {_months_sql('d1', 'd2')} AS m,
    CASE WHEN day(d2) - day(d1) < 0 THEN day(d2) - day(d1) + day(last_day(d1))
         ELSE day(d2) - day(d1) END AS dd
  FROM j)
SELECT id,
  CASE WHEN d1 IS NULL OR d2 IS NULL THEN NULL
       WHEN d2 < d1 OR 30 * m + dd <= 90 THEN 'Очень быстро'
       WHEN 30 * m + dd < 180 THEN 'Быстро'
       WHEN 30 * m + dd < 360 THEN 'Долго'
       ELSE 'Очень долго' END AS message,
  CAST(m AS INTEGER) AS sale_term
FROM k
"""


@per_listing
def criterion_averages(t: Tables) -> DataFrame:
    """Mean score per (listing id, criterion name); the listing need not exist."""
    return criterion_means(t, t.ratings.filter(F.col("object_id").isNotNull()))


CRITERION_AVERAGES_SQL = """
SELECT r.object_id, c.name AS criterion, avg(r.rate) AS avg_rate
FROM ratings r JOIN criteria c ON c.id = r.parameter_id
WHERE r.object_id IS NOT NULL GROUP BY 1, 2
"""


def listings_in_ppm_range(
    t: Tables, low: float = 100_000, high: float = 200_000, type_name: str = "Квартира"
) -> DataFrame:
    """Listings of a type, in an existing district, with low <= price per m² <= high."""
    return (
        t.listings.filter(id_filter("type_id", t.ids_named("property_types", type_name)))
        .filter(ppm().between(low, high))
        .join(named(t.districts, "district"), "district_id")
        .select("id", "address", "district", "rooms")
    )


LISTINGS_IN_PPM_RANGE_SQL = """
SELECT l.id, l.address, d.name AS district, l.rooms
FROM listings l JOIN districts d ON d.id = l.district_id JOIN property_types p ON p.id = l.type_id
WHERE p.name = 'Квартира' AND l.cost / NULLIF(l.square, 0) BETWEEN 100000 AND 200000
"""


def avg_sale_price_change(
    t: Tables, start_year: int = 2015, end_year: int = 2020, type_id: int = 1
) -> DataFrame:
    """(mean sale price in start_year / mean in end_year − 1) × 100.

    The agency's report compares a listing's type with itself, so the type
    parameter only removes deals whose listing is missing or has no type;
    ``type_id`` is accepted for that signature and does not filter further.
    """
    del type_id
    typed = t.listings.filter(F.col("type_id").isNotNull()).select(F.col("id").alias("object_id"))
    year = F.year("sale_date")
    means = (
        t.unique_deals()
        .filter(in_years("sale_date", start_year, end_year))
        .join(typed, "object_id", "left_semi")
        .agg(
            F.avg(F.when(year == start_year, F.col("cost"))).alias("a"),
            F.avg(F.when(year == end_year, F.col("cost"))).alias("b"),
        )
    )
    return means.select(((ratio("a", "b") - 1) * 100).alias("change_percent"))


AVG_SALE_PRICE_CHANGE_SQL = """
WITH d AS (
  SELECT d.* FROM (SELECT DISTINCT * FROM deals) d JOIN listings l ON l.id = d.object_id
  WHERE l.type_id IS NOT NULL)
SELECT ((SELECT avg(cost) FROM d WHERE year(sale_date) = 2015)
        / NULLIF((SELECT avg(cost) FROM d WHERE year(sale_date) = 2020), 0) - 1) * 100
       AS change_percent
"""


def avg_sale_price_change_for_type(
    t: Tables, start_year: int = 2015, end_year: int = 2020, type_id: int = 1
) -> DataFrame:
    """Percent change of the mean sale price of one property type from start_year to end_year."""
    typed = t.listings.filter(F.col("type_id") == type_id).select(F.col("id").alias("object_id"))
    year = F.year("sale_date")
    means = (
        t.unique_deals()
        .filter(in_years("sale_date", start_year, end_year))
        .join(typed, "object_id", "left_semi")
        .agg(
            F.avg(F.when(year == start_year, F.col("cost"))).alias("a"),
            F.avg(F.when(year == end_year, F.col("cost"))).alias("b"),
        )
    )
    return means.select(((ratio("b", "a") - 1) * 100).alias("change_percent"))


AVG_SALE_PRICE_CHANGE_FOR_TYPE_SQL = """
WITH d AS (
  SELECT d.* FROM (SELECT DISTINCT * FROM deals) d JOIN listings l ON l.id = d.object_id
  WHERE l.type_id = 1)
SELECT ((SELECT avg(cost) FROM d WHERE year(sale_date) = 2020)
        / NULLIF((SELECT avg(cost) FROM d WHERE year(sale_date) = 2015), 0) - 1) * 100
       AS change_percent
"""


def room_type_area_share(t: Tables) -> DataFrame:
    """Per listing and room type: the percent of the listing's area its rooms of that type take."""
    per_type = t.rooms.groupBy("object_id", "room_type_id").agg(F.sum("square").alias("area"))
    listings = t.listings.select(F.col("id").alias("object_id"), F.col("square").alias("l_square"))
    return per_type.join(listings, "object_id").select(
        "object_id", "room_type_id",
        round_half_up(ratio("area", "l_square") * 100, 2).alias("area_percent"),
    )


ROOM_TYPE_AREA_SHARE_SQL = """
SELECT r.object_id, r.room_type_id,
  round((sum(r.square) / NULLIF(any_value(l.square), 0) * 100)::DECIMAL(38,10), 2)::DOUBLE
    AS area_percent
FROM rooms r JOIN listings l ON l.id = r.object_id
GROUP BY r.object_id, r.room_type_id
"""


def room_area_ratio(t: Tables) -> DataFrame:
    """Per room row of an existing listing: listing square / room square, to 2 decimals."""
    listings = t.listings.select(F.col("id").alias("object_id"), F.col("square").alias("l_square"))
    return t.rooms.join(listings, "object_id").select(
        "room_type_id",
        round_half_up(ratio("l_square", "square"), 2).alias("ratio"),
        "object_id",
    )


ROOM_AREA_RATIO_SQL = """
SELECT r.room_type_id, round((l.square / NULLIF(r.square, 0))::DECIMAL(38,10), 2)::DOUBLE AS ratio,
       r.object_id
FROM rooms r JOIN listings l ON l.id = r.object_id
"""


def _initial(name: str):
    """First character followed by a dot; NULL stays NULL."""
    return F.concat(F.substring(name, 1, 1), F.lit("."))


def multi_district_realtors(t: Tables, more_than: int = 2) -> DataFrame:
    """Short names ``Surname F. P.`` of realtors who sold in more than ``more_than`` districts."""
    listings = t.listings.select(F.col("id").alias("object_id"), "district_id").join(
        F.broadcast(t.districts.select(F.col("id").alias("district_id"))), "district_id", "left_semi"
    )
    busy = (
        t.deals.select("object_id", "realtor_id")
        .join(listings, "object_id")
        .groupBy("realtor_id")
        .agg(F.count_distinct("district_id").alias("n_districts"))
        .filter(F.col("n_districts") > more_than)
        .select(F.col("realtor_id").alias("id"))
    )
    return (
        t.realtors.join(busy, "id", "left_semi")
        .select(join_names("s_name", _initial("f_name"), _initial("t_name")).alias("realtor_name"))
        .distinct()
    )


MULTI_DISTRICT_REALTORS_SQL = """
WITH b AS (
  SELECT d.realtor_id FROM deals d JOIN listings l ON l.id = d.object_id
  JOIN districts di ON di.id = l.district_id
  GROUP BY d.realtor_id HAVING count(DISTINCT l.district_id) > 2)
SELECT DISTINCT concat_ws(' ', r.s_name, left(r.f_name, 1) || '.', left(r.t_name, 1) || '.')
       AS realtor_name
FROM realtors r JOIN b ON b.realtor_id = r.id
"""


def sold_in_but_not(
    t: Tables, district_1: str = "Ольховка", district_2: str = "Северный Луг"
) -> DataFrame:
    """Full-name texts of realtors who sold in district_1 and not in district_2 (EXCEPT).

    One join of the deals with the listings of both districts flags, per
    realtor, where they sold; the flags are then pooled per full-name text,
    so a namesake who sold in district_2 removes the name, as EXCEPT does.
    """
    first = t.ids_named("districts", district_1)
    second = t.ids_named("districts", district_2)
    listings = t.listings.filter(id_filter("district_id", first + second)).select(
        F.col("id").alias("object_id"),
        F.col("district_id").isin(first).alias("in_1"),
        F.col("district_id").isin(second).alias("in_2"),
    )
    per_realtor = (
        t.deals.select("object_id", "realtor_id")
        .join(listings, "object_id")
        .groupBy("realtor_id")
        .agg(F.bool_or("in_1").alias("in_1"), F.bool_or("in_2").alias("in_2"))
    )
    fio = join_text("s_name", F.lit(" "), "f_name", F.lit(" "), "t_name").alias("fio")
    names = broadcast_within(
        t, "realtors", t.realtors.select(F.col("id").alias("realtor_id"), fio)
    )
    return (
        per_realtor.join(names, "realtor_id")
        .groupBy("fio")
        .agg(F.bool_or("in_1").alias("in_1"), F.bool_or("in_2").alias("in_2"))
        .filter(F.col("in_1") & ~F.col("in_2"))
        .select("fio")
    )


SOLD_IN_BUT_NOT_SQL = """
SELECT coalesce(r.s_name, '') || ' ' || coalesce(r.f_name, '') || ' ' || coalesce(r.t_name, '') AS fio
FROM deals d JOIN listings l ON l.id = d.object_id JOIN districts di ON di.id = l.district_id
JOIN realtors r ON r.id = d.realtor_id WHERE di.name = 'Ольховка'
EXCEPT
SELECT coalesce(r.s_name, '') || ' ' || coalesce(r.f_name, '') || ' ' || coalesce(r.t_name, '')
FROM deals d JOIN listings l ON l.id = d.object_id JOIN districts di ON di.id = l.district_id
JOIN realtors r ON r.id = d.realtor_id WHERE di.name = 'Северный Луг'
"""


def sales_mix(t: Tables, year: int = 2022) -> DataFrame:
    """Per type: deals of the year, their share of all the year's deals, their value.

    The share's denominator counts every deal of the year, including deals
    whose listing or type is missing; it is a sum over the per-type rows
    (at most one per type plus one for "no type"), which are computed once
    into a checkpoint so the sum does not recompute the plan.
    """
    in_year = t.unique_deals().filter(in_years("sale_date", year)).select("object_id", "cost")
    listings = t.listings.select(F.col("id").alias("object_id"), "type_id")
    per_type_id = (
        in_year.join(listings, "object_id", "left")
        .groupBy("type_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("cost").alias("amount"))
    )
    per_type = materialize(
        per_type_id.join(named(t.property_types, "type"), "type_id", "left")
        .groupBy("type")
        .agg(F.sum("n").alias("quantity"), F.sum("amount").alias("total_amount"))
    )
    total = per_type.agg(F.sum("quantity")).scalar()
    return per_type.filter(F.col("type").isNotNull()).select(
        "type",
        F.col("quantity").cast("long").alias("quantity"),
        (F.col("quantity") / total * 100).alias("part"),
        "total_amount",
    )


SALES_MIX_SQL = """
WITH d AS (SELECT DISTINCT * FROM deals WHERE year(sale_date) = 2022)
SELECT p.name AS type, count(*) AS quantity,
       count(*) / (SELECT count(*) FROM d) * 100 AS part, sum(d.cost) AS total_amount
FROM d JOIN listings l ON l.id = d.object_id JOIN property_types p ON p.id = l.type_id
GROUP BY p.name
"""


@per_listing
def mortgage_payments(
    t: Tables, percent: float = 10, months: int = 240, down: float = 1_000_000
) -> DataFrame:
    """Monthly annuity payment for each listing: (cost − down)·i·(1+i)ⁿ / ((1+i)ⁿ − 1)."""
    i = percent / 1200
    growth = F.pow(F.lit(1 + i), F.lit(months))
    payment = ratio((F.col("cost") - down) * F.lit(i) * growth, growth - 1)
    return t.listings.select("id", payment.alias("payment"))


MORTGAGE_PAYMENTS_SQL = """
SELECT id, (cost - 1000000) * (10 / 1200) * pow(1 + 10 / 1200, 240)
           / NULLIF(pow(1 + 10 / 1200, 240) - 1, 0) AS payment
FROM listings
"""


@per_listing
def property_tax(t: Tables, rate: float = 13, share: float = 100) -> DataFrame:
    """Tax owed on each listing: cost × share / 100 × rate / 100."""
    return t.listings.select(
        "id", (F.col("cost") * F.lit(share) / 100 * F.lit(rate) / 100).alias("tax")
    )


PROPERTY_TAX_SQL = "SELECT id, cost * 100 / 100 * 13 / 100 AS tax FROM listings"
