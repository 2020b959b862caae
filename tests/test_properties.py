"""Properties: calendar arithmetic against its definition, results independent of partitioning."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import spark_rows
from estate_analytics.functions.exprs import leftover_days, whole_months
from estate_analytics.plans import finance, market, pricing, reports, rules, search
from estate_analytics.operators import changes
from estate_analytics.sources.tables import Tables

dates = st.dates(min_value=dt.date(2008, 1, 1), max_value=dt.date(2025, 12, 31))


def months_by_definition(a: dt.date, b: dt.date) -> int:
    def forward(x, y):
        return 12 * (y.year - x.year) + (y.month - x.month) - (1 if y.day < x.day else 0)

    return forward(a, b) if b >= a else -forward(b, a)


def days_by_definition(a: dt.date, b: dt.date) -> int:
    diff = b.day - a.day
    if diff < 0:
        nxt = dt.date(a.year + (a.month == 12), a.month % 12 + 1, 1)
        diff += (nxt - dt.timedelta(days=1)).day
    return diff


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(dates, dates), min_size=1, max_size=200))
def test_whole_months_and_days_follow_their_definition(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select("a", "b", whole_months("a", "b").alias("m"), leftover_days("a", "b").alias("d"))
    for r in got.collect():
        assert r["m"] == months_by_definition(r["a"], r["b"])
        if r["b"] >= r["a"]:
            assert r["d"] == days_by_definition(r["a"], r["b"])


QUERIES = [
    market.below_district_ppm, market.yoy_sales_by_district, reports.avg_rating_by_district,
    search.avg_rating_sold_by, finance.sales_mix, rules.accrue_bonuses, changes.apply_deal_changes,
    finance.multi_district_realtors,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_results_do_not_depend_on_partitioning(spark, data_dir, query):
    path = os.path.join(data_dir, "odd")
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(spark_rows(query(Tables.read(spark, path))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


# Values of Russian number words, for reading spelled amounts back.
WORD_VALUES = {
    "ноль": 0, "один": 1, "одна": 1, "два": 2, "две": 2, "три": 3, "четыре": 4, "пять": 5,
    "шесть": 6, "семь": 7, "восемь": 8, "девять": 9, "десять": 10, "одиннадцать": 11,
    "двенадцать": 12, "тринадцать": 13, "четырнадцать": 14, "пятнадцать": 15,
    "шестнадцать": 16, "семнадцать": 17, "восемнадцать": 18, "девятнадцать": 19,
    "двадцать": 20, "тридцать": 30, "сорок": 40, "пятьдесят": 50, "шестьдесят": 60,
    "семьдесят": 70, "восемьдесят": 80, "девяносто": 90, "сто": 100, "двести": 200,
    "триста": 300, "четыреста": 400, "пятьсот": 500, "шестьсот": 600, "семьсот": 700,
    "восемьсот": 800, "девятьсот": 900,
}
SCALE_VALUES = {"тысяч": 1000, "миллион": 10**6, "миллиард": 10**9}
ROUBLE_WORDS = {"рубль", "рубля", "рублей"}


def read_amount(text: str) -> tuple[int, str]:
    """The number and the rouble word of a spelled amount."""
    words = text.split()
    rouble = words[-1]
    sign, total, group = 1, 0, 0
    for w in words[:-1]:
        if w == "минус":
            sign = -1
        elif w in WORD_VALUES:
            group += WORD_VALUES[w]
        elif any(w.startswith(stem) for stem in SCALE_VALUES):
            stem = next(s for s in SCALE_VALUES if w.startswith(s))
            if SCALE_VALUES[stem] == 1000:
                # Thousands stay in the running group: "два тысячи сто ... миллион".
                group = max(group, 1) * 1000
            else:
                total += max(group, 1) * SCALE_VALUES[stem]
                group = 0
        elif w in ("а", "ов"):
            # The established wording writes the plural ending of миллион apart.
            continue
        else:
            raise AssertionError(f"unexpected word {w!r} in {text!r}")
    return sign * (total + group), rouble


def rouble_form(n: int) -> str:
    n = abs(n)
    if 11 <= n % 100 <= 14:
        return "рублей"
    return {1: "рубль", 2: "рубля", 3: "рубля", 4: "рубля"}.get(n % 10, "рублей")


def _spell_all(spark, spell, numbers):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(numbers)], "id long, cost double")
    df = df.select("id", "cost", F.lit(None).cast("long").alias("object_id"),
                   F.lit(None).cast("date").alias("sale_date"),
                   F.lit(None).cast("long").alias("realtor_id"))
    return {int(r["amount"]): r["amount_words"] for r in spell(Tables.of(spark, deals=df)).collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-(10**12) + 1, max_value=10**12 - 1), min_size=1, max_size=300))
def test_grammatical_amounts_read_back_exactly(spark, numbers):
    for n, text in _spell_all(spark, pricing.spell_sale_amounts_grammatical, numbers).items():
        value, rouble = read_amount(text)
        assert value == n and rouble == rouble_form(n), text
        assert "  " not in text


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=1, max_value=2**31 - 1), min_size=1, max_size=300))
def test_established_wording_reads_back_exactly(spark, numbers):
    for n, text in _spell_all(spark, pricing.spell_sale_amounts, numbers).items():
        value, rouble = read_amount(text)
        assert value == n, text
        assert rouble in ROUBLE_WORDS
