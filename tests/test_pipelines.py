"""The writing forms of the jobs: new snapshots, quarantines, appends and resumable merges."""

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from estate_analytics import jobs
from estate_analytics.operators import changes, maintenance, quality
from estate_analytics.plans import finance, pricing, publishing, rules, workforce
from estate_analytics.sources.tables import Tables


@pytest.fixture()
def odd(spark, data_dir):
    return Tables.read(spark, os.path.join(data_dir, "odd"))


def test_deal_intake_writes_every_output(spark, odd, tmp_path):
    out = str(tmp_path / "intake")
    verdicts = rules.deal_intake_to(odd, out)
    accepted = spark.read.parquet(f"{out}/accepted")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    n = odd.deal_changes.dropDuplicates(["seq"]).count()
    assert accepted.count() + quarantined.count() == n
    assert quarantined.filter(F.col("violation").isNull()).count() == 0
    assert verdicts.filter("accepted").count() == accepted.count()
    assert spark.read.parquet(f"{out}/audit").count() == accepted.count()
    listings = spark.read.parquet(f"{out}/listings")
    assert listings.count() == odd.listings.count()
    bonuses = spark.read.parquet(f"{out}/bonuses")
    assert bonuses.count() > 0


def test_publish_clean_deals_quarantines_with_reasons(spark, odd, tmp_path):
    clean = rules.publish_clean_deals_to(odd, str(tmp_path / "clean"), str(tmp_path / "q"))
    rejected = spark.read.parquet(str(tmp_path / "q"))
    assert clean.select("id").distinct().count() == clean.count()
    assert set(r["reason"] for r in rejected.select("reason").distinct().collect()) <= {
        "conflicting_id", "dangling_object", "dangling_realtor"
    }
    assert clean.count() + rejected.count() == odd.unique_deals().count()


@pytest.mark.parametrize("plan, tables", [
    (rules.deal_intake, {"accepted", "quarantine", "listings", "bonuses", "audit", "verdicts"}),
    (rules.publish_clean_deals, {"deals", "quarantine"}),
    (rules.accrue_bonuses, {"bonuses", "quarantine"}),
    (pricing.mark_down_stale, {"listings", "price_history"}),
    (workforce.monthly_payroll, {"realtors", "salary"}),
])
def test_jobs_store_every_table_and_return_the_plan_rows(spark, odd, data_dir, tmp_path, monkeypatch, plan, tables):
    monkeypatch.setattr(jobs, "new_work_dir", lambda spark, name: str(tmp_path / name))
    got = getattr(jobs, plan.__name__)(spark, os.path.join(data_dir, "odd"))
    want = plan(odd)
    assert got.dtypes == want.dtypes and spark_rows(got) == spark_rows(want)
    assert {t for t in os.listdir(tmp_path / plan.__name__) if spark.read.parquet(str(tmp_path / plan.__name__ / t)).columns} == tables


def test_apply_changes_to_a_new_version_and_skip_when_done(spark, odd, tmp_path):
    root = str(tmp_path / "deals")
    first = changes.apply_deal_changes_to(odd, root)
    written = spark.read.parquet(first)
    assert spark_rows(written) == spark_rows(changes.apply_deal_changes(odd))
    marker = os.path.join(first, "_SUCCESS")
    stamp = os.path.getmtime(marker)
    again = changes.apply_deal_changes_to(odd, root)
    assert again == first and os.path.getmtime(marker) == stamp
    listing_root = str(tmp_path / "listings")
    target = changes.apply_listing_changes_to(odd, listing_root)
    assert spark_rows(spark.read.parquet(target)) == spark_rows(changes.apply_listing_changes(odd))


def test_mark_down_compounds_and_records_history(spark, odd, tmp_path):
    once = pricing.mark_down_stale_to(odd, str(tmp_path / "l1"), str(tmp_path / "h"))
    twice = pricing.mark_down_stale_to(
        odd.with_tables(listings=once), str(tmp_path / "l2"), str(tmp_path / "h")
    )
    history = spark.read.parquet(str(tmp_path / "h"))
    assert history.count() == 2 * odd.listings.count()
    cut = once.join(twice.select("id", F.col("cost").alias("c2")), "id").filter(
        (F.col("c2") < F.col("cost") - 1e-6)
    )
    assert cut.count() > 0


def test_record_commission_appends_again_on_repeat(spark, odd, tmp_path):
    path = str(tmp_path / "salary")
    finance.record_commission_to(odd, path)
    finance.record_commission_to(odd, path)
    table = spark.read.parquet(path)
    assert table.count() == 2 * odd.realtors.count()
    extremes = finance.salary_extremes(odd, salaries=table).first()
    assert extremes == finance.salary_extremes(odd).first()


def test_payroll_and_attendance_snapshots(spark, odd, tmp_path):
    pay = workforce.monthly_payroll_to(odd, str(tmp_path / "r"), str(tmp_path / "s"), month=1,
                                       year=2024)
    realtors = spark.read.parquet(str(tmp_path / "r"))
    assert spark_rows(realtors.select("id", "late_arrivals", "overtime")) == spark_rows(
        workforce.attendance_totals(odd)
    )
    assert spark.read.parquet(str(tmp_path / "s")).count() == pay.count()


def test_maintenance_change_rows(spark, odd):
    updated = maintenance.update_where_listings_changes(odd)
    hits = odd.listings.filter(F.col("list_date") < "2015-01-01").count()
    assert updated.count() == hits
    assert updated.select("seq").distinct().count() == hits
    last = odd.listing_changes.agg(F.max("seq")).first()[0]
    assert updated.agg(F.min("seq")).first()[0] == last + 1
    deleted = maintenance.delete_where_deals_changes(odd)
    assert deleted.count() == odd.unique_deals().filter(F.col("cost") < 5_000_000).count()
    kept = maintenance.delete_where_deals(odd)
    assert kept.count() + odd.deals.filter(F.col("cost") < 5_000_000).count() == odd.deals.count()


def test_constraint_violations_written(spark, odd, tmp_path):
    written = quality.constraint_violations_to(odd, str(tmp_path / "v"))
    assert spark_rows(written) == spark_rows(quality.constraint_violations(odd))
    rules_seen = {r["rule"] for r in written.select("rule").distinct().collect()}
    assert "primary_key" in rules_seen and "foreign_key:object_id" in rules_seen


def test_schema_mismatch_fails_the_read(spark, tmp_path):
    from estate_analytics.sources.tables import SchemaMismatch

    folder = tmp_path / "bad"
    # A made-up districts table whose id is stored as a 32-bit integer.
    spark.createDataFrame([(1, "x")], "id int, name string").write.parquet(
        str(folder / "districts.parquet")
    )
    with pytest.raises(SchemaMismatch):
        Tables.read(spark, str(folder)).districts


def test_csv_tables_parse_day_first_dates_and_comma_timestamps(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "deals.csv").write_text(
        "id,object_id,sale_date,realtor_id,cost\n1,2,9.4.2018,3,4000000\n2,2,28.12.2022,,\n",
        encoding="utf-8",
    )
    (folder / "badge_events.csv").write_text(
        "id,realtor_id,action_time,action_type,recorded_at\n"
        "1,1,\"2023-01-01,9:10:00\",1,\"2023-01-01,9:10:05\"\n",
        encoding="utf-8",
    )
    t = Tables.read(spark, str(folder), fmt="csv")
    rows = sorted(tuple(r) for r in t.deals.collect())
    import datetime as dt

    assert rows == [(1, 2, dt.date(2018, 4, 9), 3, 4000000.0), (2, 2, dt.date(2022, 12, 28), None, None)]
    swipe = t.badge_events.first()
    assert swipe["action_time"] == dt.datetime(2023, 1, 1, 9, 10, 0)
    assert t.badge_events.schema["action_time"].dataType.simpleString() == "timestamp_ntz"
    assert workforce.attendance_totals(t.with_tables(
        realtors=spark.createDataFrame([(1, None, None, None, None, None, None, 0, 0)],
                                       "id long, s_name string, f_name string, t_name string, "
                                       "contacts string, passport string, base_salary decimal(19,2), "
                                       "late_arrivals long, overtime long")
    )).first()["late_arrivals"] == 600


def test_legacy_tables_are_renamed(spark):
    sales = spark.createDataFrame([(7, 3, None, 2, 5.0)],
                                  "sale_id long, reo_id long, date date, realtor_id long, cost double")
    eva = spark.createDataFrame([(1, 3, None, 4, 9.0)],
                                "eva_id long, reo_id long, date date, ec_id long, score double")
    realtors = spark.createDataFrame([(2, "Иванов", "Иван", "Иванович", "221-329-13")],
                                     "realtor_id long, s_name string, f_name string, t_name string, "
                                     "phone_num string")
    out = maintenance.conform_legacy({"sales": sales, "eva": eva, "realtors": realtors})
    assert out["deals"].columns == ["id", "object_id", "sale_date", "realtor_id", "cost"]
    assert tuple(out["ratings"].first()) == (1, 3, None, 4, 9.0)
    r = out["realtors"].first()
    assert (r["id"], r["contacts"], r["passport"]) == (2, "221-329-13", None)


def test_append_rows_fills_defaults_and_continues_ids(spark):
    table = spark.createDataFrame([(3, "a", 1), (9, "b", 2)], "id long, name string, n long")
    rows = spark.createDataFrame([(100, "z"), (50, "y")], "id long, name string")
    out = maintenance.append_rows(table, rows, defaults={"n": 0}, id_col="id",
                                  order_by=[F.col("name").asc()])
    assert sorted(tuple(r) for r in out.collect()) == [
        (3, "a", 1), (9, "b", 2), (10, "y", 0), (11, "z", 0)
    ]
    evolved = maintenance.evolve_schema(table, add={"passport": (None, "string")},
                                        widen={"n": "decimal(19,2)"})
    assert [f.dataType.simpleString() for f in evolved.schema.fields] == [
        "bigint", "string", "decimal(19,2)", "string"
    ]


def test_tables_are_replaced_by_new_versions_never_overwritten(spark, tmp_path):
    from estate_analytics.sources import sinks

    root = str(tmp_path / "t")
    first = sinks.replace_table(spark.createDataFrame([(1,)], "x long"), root)
    second = sinks.replace_table(spark.createDataFrame([(2,)], "x long"), root)
    assert [r["x"] for r in sinks.read_latest(spark, root).collect()] == [2]
    assert [r["x"] for r in spark.read.parquet(first).collect()] == [1]
    third = sinks.empty_table(spark.createDataFrame([(3,)], "x long"), root)
    assert sinks.read_latest(spark, root).count() == 0 and second != third
    with pytest.raises(ValueError):
        sinks.write_table(spark.createDataFrame([(1,)], "x long"), first, mode="overwrite")


def test_unfinished_attempts_are_left_and_retried_batches_count_once(spark, odd, tmp_path):
    from estate_analytics.sources import sinks

    root = tmp_path / "deals"
    last = odd.deal_changes.agg(F.max("seq")).first()[0]
    # An attempt left behind by a stopped run: files but no success marker.
    stale = root / f"v={last}" / "attempt=tstale"
    stale.mkdir(parents=True)
    (stale / "part-0.parquet").write_bytes(b"")
    path = changes.apply_deal_changes_to(odd, str(root))
    assert path != str(stale) and stale.exists()
    assert spark_rows(spark.read.parquet(path)) == spark_rows(changes.apply_deal_changes(odd))

    batches = str(tmp_path / "updates")
    rows = spark.createDataFrame([(1, 5.0)], "k long, v double")
    sinks.write_attempt(rows, f"{batches}/batch_id=0")
    sinks.write_attempt(rows, f"{batches}/batch_id=0")
    sinks.write_attempt(spark.createDataFrame([(2, 1.0)], "k long, v double"), f"{batches}/batch_id=1")
    got = sinks.read_batches(spark, batches)
    assert sorted(tuple(r) for r in got.select("k", "v", "batch_id").collect()) == [
        (1, 5.0, 0), (2, 1.0, 1)
    ]


def test_one_mismatching_file_among_many_fails_the_read(spark, tmp_path):
    from estate_analytics.sources.tables import SchemaMismatch

    folder = tmp_path / "mixed" / "districts.parquet"
    spark.createDataFrame([(1, "a")], "id long, name string").write.parquet(str(folder))
    # A made-up second delivery whose id is stored as a 32-bit integer.
    spark.createDataFrame([(2, "b")], "id int, name string").write.mode("append").parquet(str(folder))
    with pytest.raises(Exception) as failure:
        Tables.read(spark, str(tmp_path / "mixed")).districts
    assert isinstance(failure.value, SchemaMismatch) or "merge" in str(failure.value).lower()


def test_publishing_moves_only_rows_whose_id_comes_up_again(spark):
    """Copies count once, rows with an id of their own stay in their partition, and a null id can repeat too."""
    unique = spark.range(0, 400, 1, 4).select("id", F.spark_partition_id().alias("place"))
    again = spark.createDataFrame([(500, 1), (500, 1), (501, 1), (501, 2), (None, 1), (None, 2)], "id long, place int")
    got = publishing._distinct_rows(unique.unionByName(again)).withColumn("now", F.spark_partition_id()).collect()
    assert sorted((r.id or 0, r.place, r._rows) for r in got if r.id is None or r.id >= 500) == [(0, 1, 2), (0, 2, 2), (500, 1, 1), (501, 1, 2), (501, 2, 2)]
    alone = [r for r in got if r.id is not None and r.id < 500]
    assert len(alone) == 400 and all(r.now == r.place and r._rows == 1 for r in alone)
