"""Generator laws, the distributed row number against a plain window, and plan shape checks."""

import inspect
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from estate_analytics import jobs
from estate_analytics.operators.ordering import global_row_number
from estate_analytics.sources import synth
from estate_analytics.sources.tables import Tables


@pytest.fixture()
def small(spark, data_dir):
    return Tables.read(spark, os.path.join(data_dir, "sf0.001"))


def _with_partitions(spark, n, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return spark_rows(fn())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_listings_laws(spark, small):
    rows = synth.generate_listings(small, n=2000, seed=7)
    assert rows.count() == 2000
    assert rows.select(F.min("id"), F.max("id"), F.count_distinct("id")).first() == (1, 2000, 2000)
    bad = rows.filter(
        ~F.col("floor").between(1, 10) | ~F.col("rooms").between(1, 4)
        | ~F.col("square").between(10, 120) | (F.col("square") != F.floor("square"))
        | ~F.year("list_date").between(2010, 2022) | (F.dayofmonth("list_date") > 28)
        | ~F.col("address").rlike(r"^.+, дом ([1-9]|1[0-6]), кв ([1-9]|1[0-9]|2[0-5])$")
    )
    assert bad.count() == 0
    formula = ((F.col("rooms") * 2 + 6) * 1_000_000.0 * (F.col("type_id") / 10 + 1)
               * F.col("square") / 65)
    noise = F.col("cost") - formula
    assert rows.filter((noise < 1000) | (noise >= 100001)).count() == 0
    for col, lookup in (("district_id", "districts"), ("type_id", "property_types"),
                        ("material_id", "materials")):
        ids = small.table(lookup).select(F.col("id").alias(col))
        assert rows.join(ids, col, "left_anti").count() == 0
    streets = rows.groupBy("district_id").agg(
        F.count_distinct(F.regexp_extract("address", r"^(.+), дом", 1)).alias("n")
    )
    assert streets.filter("n > 1").count() == 0


def test_generators_ignore_partitioning_and_follow_the_seed(spark, small):
    a = _with_partitions(spark, 3, lambda: synth.generate_deals(small, seed=11))
    b = _with_partitions(spark, 17, lambda: synth.generate_deals(small, seed=11))
    assert a == b
    c = spark_rows(synth.generate_deals(small, seed=12))
    assert a != c
    x = _with_partitions(spark, 5, lambda: synth.generate_listings(small, n=300, seed=3))
    y = _with_partitions(spark, 11, lambda: synth.generate_listings(small, n=300, seed=3))
    assert x == y


def test_ratings_deals_rooms_laws(spark, small):
    n = small.listings.select("id").distinct().count()
    ratings = synth.generate_ratings(small, seed=5)
    assert ratings.count() == 5 * n
    assert ratings.filter(~F.col("rate").between(0, 10) | (F.col("rate") != F.floor("rate"))).count() == 0
    assert ratings.join(small.listings.select(F.col("id").alias("object_id")), "object_id",
                        "left_anti").count() == 0
    assert ratings.join(small.criteria.select(F.col("id").alias("parameter_id")), "parameter_id",
                        "left_anti").count() == 0
    deals = synth.generate_deals(small, seed=5)
    assert deals.count() == 3 * n
    assert deals.filter(~F.col("cost").between(4_000_000, 49_999_000)
                        | (F.col("cost") % 1000 != 0)).count() == 0
    assert deals.join(small.realtors.select(F.col("id").alias("realtor_id")), "realtor_id",
                      "left_anti").count() == 0
    rooms = synth.generate_rooms(small, seed=5)
    per = rooms.groupBy("object_id").count()
    assert per.count() == n
    assert per.filter(~F.col("count").between(1, 8)).count() == 0
    assert rooms.filter(~F.col("room_type_id").between(1, 4) | ~F.col("square").between(5, 25)).count() == 0


def test_global_row_number_matches_a_window(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("k"), F.col("id").alias("u"), F.when(F.col("id") % 13 == 0, None)
        .otherwise(F.col("id") % 7).alias("v")
    ).repartition(9)
    order = [F.col("v").desc_nulls_first(), F.col("k").asc(), F.col("u").asc()]
    got = global_row_number(df, order, name="rn", num_partitions=6)
    want = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    assert spark_rows(got) == spark_rows(want)


PLANS = {name: job.plan for name, job in inspect.getmembers(jobs, lambda x: hasattr(x, "plan"))}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_has_no_python_udf_or_product(small, name):
    """The plan behind a job, also where the job itself returns a table that it stored."""
    plan = PLANS[name](small)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_lookup_filters_reach_the_scan(spark, data_dir):
    df = jobs.listings_above_area(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(type_id" in plan or "EqualTo(type_id" in plan
    assert "ReadSchema: struct<id:bigint,district_id:bigint,address:string,type_id:bigint," in plan


def test_running_sum_before_matches_a_window_with_a_hot_key(spark):
    from estate_analytics.operators.ordering import running_sum_before

    # A third of the rows share key 0; some values are NULL.
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("arrival"),
        F.when(F.col("id") % 11 == 0, None).otherwise((F.col("id") % 7).cast("double")).alias("v"),
    ).repartition(5)
    got = running_sum_before(df, "k", "arrival", "v", num_partitions=7)
    earlier = Window.partitionBy("k").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("sum_before", F.sum("v").over(earlier))
    assert spark_rows(got) == spark_rows(want)
