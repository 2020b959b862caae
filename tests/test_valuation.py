"""Price indices, estimates and price levels against hand-solved cases and plain computations; the homes are made up."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from estate_analytics.plans import valuation
from estate_analytics.sources.schemas import schema_of
from estate_analytics.sources.tables import Tables


def index_of(spark, homes, sales):
    """{(district, year): (sales, index)} of homes {id: district} and sales (id, listing, year, cost)."""
    listings = spark.createDataFrame([(i, d) for i, d in homes.items()], "id long, district_id long")
    deals = spark.createDataFrame([(i, o, dt.date(y, 3, 1), 1, c) for i, o, y, c in sales], schema_of("deals"))
    t = Tables.of(spark, listings=listings, deals=deals, districts=spark.createDataFrame([(1, "north"), (2, "south")], "id long, name string"))
    return {(r.district_id, r.year): (r.sales, r.price_index and round(r.price_index, 6)) for r in valuation.district_price_index(t).collect()}


def test_index_of_hand_solved_districts(spark):
    homes = {1: 1, 2: 1, 3: 1, 4: 2, 5: 9}
    sales = [
        (1, 1, 2010, 100.0), (2, 1, 2011, 120.0), (2, 1, 2011, 120.0),  # A copy counts once.
        (3, 2, 2011, 50.0), (4, 2, 2012, 75.0), (5, 3, 2014, 10.0), (6, 3, 2015, 20.0),  # No pair links 2014 and 2015 to 2010.
        (7, 4, 2012, 80.0), (8, 4, 2012, 90.0), (9, 5, 2010, 1.0), (10, 1, 2013, -5.0),
    ]
    assert index_of(spark, homes, sales) == {
        (1, 2010): (1, 100), (1, 2011): (2, 120), (1, 2012): (1, 180), (1, 2014): (1, None), (1, 2015): (1, None), (2, 2012): (2, 100),
    }


def test_contradicting_pairs_meet_in_the_middle(spark):
    got = index_of(spark, {1: 1, 2: 1}, [(1, 1, 2010, 100.0), (2, 1, 2011, 100.0), (3, 2, 2010, 100.0), (4, 2, 2011, 400.0)])
    assert got == {(1, 2010): (2, 100), (1, 2011): (2, 200)}


def test_index_equals_least_squares_over_all_pairs(spark):
    rng = np.random.default_rng(1)
    sales = [(k, int(rng.integers(60)), int(rng.integers(2010, 2016)), float(rng.integers(50, 200))) for k in range(200)]
    got = index_of(spark, dict.fromkeys(range(60), 1), sales)
    rows, change = [], []
    for home in range(60):
        own = sorted((y, k, c) for k, o, y, c in sales if o == home)
        for (y1, _, c1), (y2, _, c2) in zip(own, own[1:]):
            row = np.zeros(6)
            row[y2 - 2010] += 1
            row[y1 - 2010] -= 1
            rows.append(row[1:])
            change.append(math.log(c2 / c1))
    levels = np.linalg.lstsq(np.array(rows), np.array(change), rcond=None)[0]
    assert [got[1, y][1] for y in range(2011, 2016)] == pytest.approx((100 * np.exp(levels)).tolist(), rel=1e-6)


def estimates(t):
    return {r.id: r.estimate for r in valuation.estimate_listing_prices(t).collect()}


def test_estimates_halve_the_plain_rules_error_and_learn_nothing_from_test_listings(spark, data_dir):
    t = Tables.read(spark, os.path.join(data_dir, "odd"))
    got = estimates(t)
    rows = t.listings.select("id", "district_id", "cost", "square").collect()
    assert len(got) == len(rows)
    assert all((got[r.id] is None) == (not (r.square or 0) > 0) and (got[r.id] is None or got[r.id] > 0) for r in rows)
    usable = [r for r in rows if (r.cost or 0) > 0 and (r.square or 0) > 0]
    learned, tested = [r for r in usable if r.id % 5], [r for r in usable if r.id % 5 == 0]
    per = {d: np.median([r.cost / r.square for r in learned if r.district_id == d]) for d in {r.district_id for r in learned} - {None}}
    whole = np.median([r.cost / r.square for r in learned])
    plain = np.median([abs(per.get(r.district_id, whole) * r.square / r.cost - 1) for r in tested])
    assert np.median([abs(got[r.id] / r.cost - 1) for r in tested]) <= plain / 2
    other = t.listings.withColumn("cost", F.when(F.col("id") % 5 == 0, 1.0).otherwise(F.col("cost"))).withColumn("cost_per_m2", F.lit(3.0))
    assert estimates(t.with_tables(listings=other)) == got


def test_price_levels_grow_day_by_day(spark, data_dir, tmp_path):
    """Days are added in mixed order; each quartile's rank is within one percent."""
    t = Tables.read(spark, os.path.join(data_dir, "odd"))
    for part in (2, 0, 1):
        got = valuation.district_price_levels_to(t.with_tables(listings=t.listings.filter(F.dayofmonth("list_date") % 3 == part)), str(tmp_path / "days"))
    names = {r.id for r in t.districts.collect()}
    rows = [r for r in t.listings.collect() if r.district_id in names and r.list_date and (r.cost or 0) > 0 and (r.square or 0) > 0]
    month = lambda d: 12 * d.year + d.month
    found = got.collect()
    assert {(r.district_id, month(r.month)) for r in found} == {(r.district_id, month(r.list_date)) for r in rows}
    for r in found:
        prices = np.array([x.cost / x.square for x in rows if x.district_id == r.district_id and 0 <= month(r.month) - month(x.list_date) < 12])
        assert r.listings == len(prices)
        for q, value in ((0.25, r.lower_quartile), (0.5, r.median), (0.75, r.upper_quartile)):
            assert (prices < value).mean() <= q + 0.01 and (prices <= value).mean() >= q - 0.01


def test_unsold_homes_count_while_they_are_watched(spark):
    """Four flats: sold in the first and third month, one sale before listing, one never sold."""
    day = lambda m, d=1: dt.date(2023, m, d)
    listings = spark.createDataFrame([(1, 1, day(1)), (2, 1, day(1)), (3, 1, day(11)), (4, 1, day(6)), (5, None, day(12))], "id long, type_id long, list_date date")
    deals = spark.createDataFrame([(1, 1, day(1, 20)), (2, 2, day(3, 5)), (3, 2, day(2, 28)), (4, 3, day(5)), (2, 2, day(3, 5))], "id long, object_id long, sale_date date")
    got = [tuple(r) for r in valuation.time_to_sale(Tables.of(spark, listings=listings, deals=deals)).orderBy(F.asc_nulls_last("type_id"), "month").collect()]
    flats = [(1, 0, 4, 1, 0.75), (1, 1, 3, 1, 0.5), *[(1, m, 1, 0, 0.5) for m in range(2, 7)]]
    assert got == [*flats, (None, 0, 1, 0, 1.0)]
