"""Streams end equal to their batch jobs, whatever the file order, re-deliveries and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same, spark_rows
from estate_analytics.operators.changes import audit_log, distinct_changes, status_from_changes
from estate_analytics.plans import pricing, rules, workforce
from estate_analytics.sources.tables import Tables
from estate_analytics.streaming import intake
from estate_analytics.streaming import jobs as streams

STATIC = ["listings", "ratings", "realtors", "districts", "property_types", "materials", "criteria"]


def split_arrivals(source_dir, target_dir, table, parts, order_by):
    """Write ``table`` as ``parts`` files whose rows arrive out of order, copies split apart."""
    data = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    data = data.sort_by([(order_by, "descending")])
    n = data.num_rows
    names = []
    for k in range(parts):
        # Interleave: file k holds every parts-th row starting at k, so copies of one
        # key land in different files and late rows arrive before early ones.
        idx = list(range(k, n, parts))
        chunk = data.take(idx)
        name = f"{table}-{k:03d}.parquet"
        pq.write_table(chunk, os.path.join(target_dir, name))
        names.append(name)
    return names


@pytest.fixture()
def arrivals(tmp_path, data_dir):
    source = os.path.join(data_dir, "odd")
    folder = tmp_path / "in"
    folder.mkdir()
    for name in STATIC:
        os.symlink(os.path.join(source, f"{name}.parquet"), folder / f"{name}.parquet")
    for table, key in (("deal_changes", "seq"), ("listing_changes", "seq"), ("badge_events", "recorded_at")):
        split_arrivals(source, str(folder), table, 4, key)
    return source, str(folder), tmp_path


def test_stream_bonuses_equal_batch_ledger(spark, arrivals):
    source, folder, tmp = arrivals
    got = streams.stream_bonuses_to(spark, folder, str(tmp / "bonus"), max_files=1)
    want = rules.accrue_bonuses(Tables.read(spark, source))
    assert spark_rows(got) == spark_rows(want)
    _, rejected = rules.bonus_ledger(
        Tables.read(spark, source).deal_changes.dropDuplicates(["seq"])
    )
    got_rejected = streams.stream_bonus_rejections(spark, str(tmp / "bonus"))
    assert spark_rows(got_rejected.select("seq", "reason")) == spark_rows(
        rejected.select("seq", "reason")
    )


def test_stream_bonuses_resume_after_a_stop(spark, arrivals, tmp_path):
    source, folder, tmp = arrivals
    late = sorted(f for f in os.listdir(folder) if f.startswith("deal_changes-"))[2:]
    held = tmp_path / "held"
    held.mkdir()
    for name in late:
        os.replace(os.path.join(folder, name), held / name)
    work = str(tmp / "resume")
    streams.stream_bonuses_to(spark, folder, work, max_files=1)
    for name in late:
        os.replace(held / name, os.path.join(folder, name))
    got = streams.stream_bonuses_to(spark, folder, work, max_files=1)
    want = rules.accrue_bonuses(Tables.read(spark, source))
    assert spark_rows(got) == spark_rows(want)


def test_stream_attendance_equals_batch_sums(spark, arrivals):
    source, folder, tmp = arrivals
    got = streams.stream_attendance_to(spark, folder, str(tmp / "att"), max_files=1)
    want = workforce.swipe_totals(Tables.read(spark, source).unique_badge_events())
    assert spark_rows(got) == spark_rows(want)


def test_stream_status_is_order_independent(spark, arrivals):
    source, folder, tmp = arrivals
    got = streams.stream_status_to(spark, folder, str(tmp / "st"), max_files=1)
    want = status_from_changes(distinct_changes(Tables.read(spark, source).deal_changes))
    assert spark_rows(got) == spark_rows(want)


def test_stream_sale_checks_equal_intake(spark, arrivals):
    source, folder, tmp = arrivals
    got = streams.stream_sale_checks_to(spark, folder, str(tmp / "sc"), max_files=1)
    want = rules.deal_intake(Tables.read(spark, source))
    assert spark_rows(got) == spark_rows(want)
    quarantine = streams.stream_sale_quarantine(spark, str(tmp / "sc"))
    assert spark_rows(quarantine) == spark_rows(want.filter("NOT accepted"))


def test_stream_change_logs_equal_batch(spark, arrivals):
    source, folder, tmp = arrivals
    got = streams.stream_change_logs_to(spark, folder, str(tmp / "logs"), max_files=1)
    t = Tables.read(spark, source)
    assert spark_rows(got) == spark_rows(audit_log(t))
    history = spark.read.parquet(str(tmp / "logs" / "price_history"))
    assert spark_rows(history.select("seq", "object_id", "new_price", "date_changed")) == spark_rows(
        pricing.capture_price_history(t)
    )
    # Running again over the same checkpoint adds nothing.
    again = streams.stream_change_logs_to(spark, folder, str(tmp / "logs"), max_files=1)
    assert again.count() == got.count()


def test_a_stream_reads_a_table_stored_as_a_folder(spark, data_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "deal_changes.parquet"))
    rows.repartition(3).write.parquet(str(tmp_path / "deal_changes.parquet"))
    got = streams.stream_status_to(spark, str(tmp_path), str(tmp_path / "work"))
    assert got.count() == status_from_changes(distinct_changes(rows)).count() > 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.read_stream(spark, str(tmp_path), "badge_events")


def test_sales_intake_ignores_file_order_and_survives_a_stop(spark, arrivals, tmp_path):
    """A first run sees half of the files; the next batch was cut short after its first try at writing."""
    source, folder, tmp = arrivals
    late = [os.path.join(folder, f"deal_changes-00{k}.parquet") for k in (0, 3)]
    for name in late:
        os.rename(name, name + ".held")
    work = str(tmp / "intake")
    part = intake.stream_deal_intake_to(spark, folder, work, max_files=1)
    cut_short = os.path.join(work, "sinks", "batch_id=2", "attempt=tcut")
    spark.createDataFrame([("audit", -1)], "sink string, id long").write.parquet(cut_short)
    os.remove(os.path.join(cut_short, "_SUCCESS"))
    for name in late:
        os.rename(name + ".held", name)
    got = intake.stream_deal_intake_to(spark, folder, work, max_files=1)
    want = spark_rows(intake.stream_deal_intake_to(spark, source, str(tmp / "at_once")))
    assert spark_rows(got) == want and part.count() < got.count()
    t = Tables.read(spark, source)
    verdicts = {r.seq: r.accepted for r in rules.deal_intake(t).collect()}
    logs = got.filter("sink IN ('audit', 'quarantine')").collect()
    assert {r.id: r.sink == "audit" for r in logs} == verdicts and len(logs) == len(verdicts)


def test_sales_intake_matches_its_statement(spark, data_dir, duck_odd):
    assert_same(intake.stream_deal_intake(spark, os.path.join(data_dir, "odd")), duck_odd, intake.STREAM_DEAL_INTAKE_SQL)
