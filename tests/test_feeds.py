"""Asking prices, versions, intake and conflicts of the change feeds, worked by hand and read back from what is stored.

All listings, prices and changes are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from estate_analytics import jobs
from estate_analytics.operators import changes
from estate_analytics.plans import feeds, finance
from estate_analytics.operators.ordering import extreme_before
from estate_analytics.sources.schemas import schema_of
from estate_analytics.sources.sinks import read_appended
from estate_analytics.sources.tables import Tables

DAY = lambda n: dt.datetime(2023, 1, n)


def listing(i, cost=100.0, square=10.0, district=1):
    return (i, district, f"street {i}", 1, 2, 1, True, cost, None, 1, square, dt.date(2020, 1, 1), cost / square)


def put(i, cost, square=10.0, district=1, per_m2=None):
    return (i, district, 1, True, cost, square, per_m2)


def sale(i, listing_id, cost):
    return (i, listing_id, dt.date(2023, 1, 5), 1, cost)


@pytest.fixture()
def make(spark):
    def tables(**rows):
        return Tables.of(spark, **{name: spark.createDataFrame(r, schema_of(name)) for name, r in rows.items()})

    return tables


def test_asking_price_is_the_latest_one_at_the_moment_of_sale(make, spark, tmp_path):
    t = make(
        listings=[listing(1), listing(2)],
        listing_changes=[
            (1, "UPDATE", put(1, 100.0), put(1, 200.0), DAY(3), None),
            (2, "UPDATE", put(1, 200.0), put(1, 300.0), DAY(5), None),
            (3, "UPDATE", put(1, 300.0), put(1, None), DAY(5), None),  # The same moment, a higher seq, no price.
            (4, "UPDATE", put(1, None), put(1, 900.0), DAY(9), None),
            (5, "DELETE", put(1, 900.0), None, DAY(2), None),
        ],
        deal_changes=[
            (1, "INSERT", None, sale(50, 1, 210.0), DAY(2), None), (2, "INSERT", None, sale(51, 1, 210.0), DAY(3), None),
            (3, "INSERT", None, sale(52, 1, 210.0), DAY(5), None), (3, "INSERT", None, sale(52, 1, 210.0), DAY(5), None),
            (4, "INSERT", None, sale(53, 2, 150.0), DAY(6), None), (5, "INSERT", None, sale(54, 77, 150.0), DAY(6), None),
            (6, "INSERT", None, sale(55, None, 1.0), DAY(6), None), (7, "DELETE", sale(50, 1, 210.0), None, DAY(7), None),
        ],
    )
    got = {r.seq: (r.paid, r.asked, r.diff_percent) for r in feeds.asking_price_at_sale_to(t, str(tmp_path / "history")).collect()}
    assert got == {1: (21, 10, 110), 2: (21, 20, 5), 3: (21, None, None), 4: (15, 10, 50), 5: (None, None, None), 6: (None, None, None)}
    assert spark.read.parquet(str(tmp_path / "history")).count() == 4
    # Taking the same feed in again changes no answer.
    again = {r.seq: r.asked for r in feeds.asking_price_at_sale_to(t, str(tmp_path / "history")).collect()}
    assert again == {k: v[1] for k, v in got.items()}


def test_state_before_a_row_when_one_key_spans_partitions(spark):
    rows = spark.range(4000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 40).alias("k"), F.col("id").alias("at"),
        F.when(F.col("id") % 7 > 0, F.struct((F.col("id") * 37 % 1000).alias("v"), "id")).alias("state"),
    )
    best, want = {}, []
    for r in sorted(rows.collect(), key=lambda r: r.at):
        want.append((r.k, r.at, best.get(r.k)))
        if r.state is not None:
            best[r.k] = max(best.get(r.k, (-1, 0)), tuple(r.state))
    got = extreme_before(rows, "k", ["at"], "state", "last").collect()
    assert sorted((r.k, r.at, r["last"] and tuple(r["last"])) for r in got) == sorted(want, key=lambda x: x[:2])


def test_versions_give_the_listings_of_any_moment(spark, data_dir, tmp_path):
    """The stored versions valid at a moment are the listings after a replay of the changes until then."""
    t = Tables.read(spark, os.path.join(data_dir, "odd"))
    versions = feeds.listing_versions_to(t, str(tmp_path / "v"), "2023-03-05 12:00:00", str(tmp_path / "then"))
    for moment in ("2022-12-31 00:00:00", "2023-03-05 12:00:00", "2023-08-01 00:00:00", "2024-06-01 00:00:00"):
        until = t.listing_changes.filter(F.col("ts") <= F.lit(moment).cast("timestamp_ntz"))
        want = spark_rows(changes.apply_listing_changes(t.with_tables(listing_changes=until)))
        assert spark_rows(feeds.listings_at(versions, moment)) == want
        if moment.startswith("2023-03"):
            assert spark_rows(spark.read.parquet(str(tmp_path / "then"))) == want


def test_late_change_has_no_version_and_a_delete_leaves_a_gap(make):
    t = make(listings=[listing(1)], listing_changes=[
        (1, "UPDATE", put(1, 100.0), put(1, 110.0), DAY(4), None),  # Decided already by seq 2.
        (2, "UPDATE", put(1, 110.0), put(1, 120.0), DAY(3), None),
        (3, "DELETE", put(1, 120.0), None, DAY(6), None),
        (4, "INSERT", None, put(1, 130.0), DAY(8), None),
        (5, "UPDATE", put(None, 1.0), put(None, 2.0), DAY(9), None),
    ])
    got = {(r.valid_from, r.valid_to, r.cost, r.address) for r in feeds.listing_versions(t).collect()}
    assert got == {(None, DAY(3), 100, "street 1"), (DAY(3), DAY(6), 120, "street 1"), (DAY(8), None, 130, "street 1")}


def test_listing_intake_stores_snapshot_history_and_quarantine(make, spark, tmp_path):
    t = make(
        districts=[(1, "a")], property_types=[(1, "b")], listings=[listing(1), listing(2), listing(3)],
        ratings=[(1, 2, None, 1, 5.0)], deals=[], rooms=[],
        listing_changes=[
            (1, "UPDATE", put(1, 100.0), put(1, 999.0, 20.0, per_m2=7.0), DAY(1), None),
            (2, "UPDATE", put(1, 999.0), put(1, 5.0, district=42, per_m2=1.0), DAY(2), None),
            (3, "DELETE", put(2, 100.0), None, DAY(3), None), (4, "DELETE", put(3, 100.0), None, DAY(3), None),
            (5, "INSERT", None, put(9, 50.0, district=None), DAY(4), None),
        ],
    )
    out = str(tmp_path / "intake")
    got = {r.seq: (r.object_id, r.accepted, r.violation, r.cost) for r in feeds.listing_intake_to(t, out).collect()}
    assert got == {
        1: (1, True, None, 140), 2: (1, False, "unknown_district", 10), 3: (2, False, "in_use", None),
        4: (3, True, None, None), 5: (9, True, None, None),
    }
    assert {(r.id, r.cost) for r in spark.read.parquet(f"{out}/listings").collect()} == {(1, 140), (2, 100), (9, None)}
    assert {(r.seq, r.new_price) for r in spark.read.parquet(f"{out}/price_history").collect()} == {(1, 7), (5, None)}
    assert {(r.seq, r.violation) for r in spark.read.parquet(f"{out}/quarantine").collect()} == {(2, "unknown_district"), (3, "in_use")}


def test_conflicts_are_judged_after_all_earlier_changes(make):
    t = make(
        listings=[], listing_changes=[], deals=[sale(1, 1, 10.0), sale(1, 1, 10.0), sale(2, 1, 20.0)],
        deal_changes=[
            (1, "UPDATE", sale(1, 1, 10.0), sale(1, 1, 11.0), DAY(9), None),
            (2, "UPDATE", sale(1, 1, 10.0), sale(1, 1, 12.0), DAY(1), None),  # A lost update.
            (3, "INSERT", None, sale(2, 1, 30.0), DAY(1), None), (4, "DELETE", sale(2, 1, 30.0), None, DAY(1), None),
            (5, "DELETE", sale(2, 1, 30.0), None, DAY(1), None), (6, "UPDATE", sale(1, 1, 12.0), sale(None, 1, 1.0), DAY(1), None),
            (7, "UPDATE", sale(1, 1, 12.0), sale(8, 1, 12.0), DAY(1), None), (8, "INSERT", None, sale(1, 1, 1.0), DAY(1), None),
        ],
    )
    got = {r.seq: (r.row_id, r.problem) for r in feeds.feed_conflicts(t).collect()}
    assert got == {2: (1, "stale"), 3: (2, "exists"), 5: (2, "missing"), 6: (1, "incomplete")}


def test_jobs_append_to_one_salary_table(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "shared_scratch", lambda spark: str(tmp_path))
    path = os.path.join(data_dir, "odd")
    n = Tables.read(spark, path).realtors.count()
    first = jobs.record_commission(spark, path)
    paid = jobs.monthly_payroll_record(spark, path)
    jobs.monthly_payroll_record(spark, path)
    salaries = read_appended(spark, f"{jobs.kept_folder(spark, path)}/realtors_salary")
    assert (first.count(), paid.count(), salaries.count()) == (n, n, 3 * n)
    lowest = finance.salary_extremes(Tables.read(spark, path), month=1, year=2024, salaries=salaries).first()
    assert tuple(lowest) == tuple(paid.agg(F.min("salary"), F.max("salary")).first())


def test_steps_beside_the_returned_rows_are_stored(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "new_work_dir", lambda spark, name: str(tmp_path / name))
    path = os.path.join(data_dir, "odd")
    t = Tables.read(spark, path)
    count = lambda name: spark.read.parquet(str(tmp_path / name)).count()
    for name in ("update_where_listings", "delete_where_deals", "append_with_new_ids", "sync_listing_status", "attendance_totals"):
        getattr(jobs, name)(spark, path)
    assert count("update_where_listings/changes") == t.listings.filter("list_date < '2015-01-01'").count()
    assert count("delete_where_deals/changes") == t.unique_deals().filter("cost < 5000000").count()
    new = t.deal_changes.filter("op = 'INSERT'").select("seq").distinct().count()
    assert count("append_with_new_ids/deals") == t.deals.count() + new
    assert spark.read.parquet(str(tmp_path / "sync_listing_status/listings")).columns == t.listings.columns
    assert spark.read.parquet(str(tmp_path / "attendance_totals/realtors")).columns == t.realtors.columns
