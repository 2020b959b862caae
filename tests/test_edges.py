"""Boundary, NULL and rounding cases on small frames built here, with values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estate_analytics.functions.exprs import round_half_up, whole_months
from estate_analytics.operators import changes as changes_module
from estate_analytics.operators.changes import merge_deal_changes
from estate_analytics.plans import finance, market, pricing, reports, rules, search, workforce
from estate_analytics.sources.schemas import DDL
from estate_analytics.sources.tables import Tables

LISTING = DDL["listings"]
DEAL = DDL["deals"]
REALTOR = DDL["realtors"]
BADGE = DDL["badge_events"]
FEED = DDL["deal_changes"]


def listing(i, **kw):
    row = dict(id=i, district_id=1, address=f"addr {i}", floor=2, rooms=2, type_id=1, status=True,
               cost=1_000_000.0, description="d", material_id=1, square=50.0,
               list_date=dt.date(2020, 1, 1), cost_per_m2=20_000.0)
    row.update(kw)
    return row


def realtor(i, **kw):
    row = dict(id=i, s_name="Иванов", f_name="Иван", t_name="Иванович", contacts="79990000000",
               passport="1234 567890", base_salary=Decimal("10000.00"), late_arrivals=0, overtime=0)
    row.update(kw)
    return row


def frame(spark, rows, ddl):
    schema = spark.createDataFrame([], ddl).schema
    cols = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def lookups(spark):
    return dict(
        districts=spark.createDataFrame([(1, "Заречье"), (2, "Ольховка")], DDL["districts"]),
        property_types=spark.createDataFrame([(1, "Квартира"), (2, "Дом")], DDL["property_types"]),
        materials=spark.createDataFrame([(1, "Панель")], DDL["materials"]),
        criteria=spark.createDataFrame([(4, "Условия для детей")], DDL["criteria"]),
    )


def test_convert_and_tax_examples(spark):
    t = Tables.of(spark, listings=frame(spark, [listing(1, cost=2_259_384.0)], LISTING))
    price = finance.convert_prices(t, "EUR").first()["price"]
    assert round(price, 4) == 25104.2667
    assert finance.property_tax(t, rate=13, share=100).first()["tax"] == pytest.approx(293719.92)
    with pytest.raises(ValueError):
        finance.convert_prices(t, "GBP")


def test_sale_speed_five_months_thirty_days_and_unsold(spark):
    t = Tables.of(
        spark,
        listings=frame(spark, [listing(1, list_date=dt.date(2021, 1, 2)), listing(2)], LISTING),
        deals=frame(spark, [dict(id=10, object_id=1, sale_date=dt.date(2021, 7, 1), realtor_id=1,
                                 cost=1.0),
                            dict(id=11, object_id=1, sale_date=dt.date(2021, 1, 3), realtor_id=1,
                                 cost=1.0)], DEAL),
    )
    got = {r["id"]: (r["message"], r["sale_term"]) for r in finance.sale_speed(t).collect()}
    assert got == {1: ("Долго", 5), 2: (None, None)}


@pytest.mark.parametrize(
    "d1,d2,months",
    [
        ("2021-01-31", "2021-02-28", 0),
        ("2021-01-31", "2021-03-01", 1),
        ("2020-02-29", "2021-02-28", 11),
        ("2021-05-15", "2021-05-15", 0),
        ("2021-05-15", "2021-01-16", -3),
        ("2021-05-15", "2021-01-15", -4),
    ],
)
def test_whole_months(spark, d1, d2, months):
    df = spark.createDataFrame([(dt.date.fromisoformat(d1), dt.date.fromisoformat(d2))], "a date, b date")
    assert df.select(whole_months("a", "b")).first()[0] == months


def test_round_half_up_on_decimal_value(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x", 2)).collect()] == [1.01, 2.68, -1.01, None]


def test_room_area_counts_earlier_rooms_and_reports_the_excess(spark):
    listings = frame(spark, [listing(2, square=108.0), listing(3, square=10.0)], LISTING)
    existing = spark.createDataFrame([(2, 1, 50.0), (2, 2, 35.0)], DDL["rooms"])
    new = spark.createDataFrame(
        [(2, 1, 37.0, 1), (3, 1, 99.0, 2), (3, 2, 1.0, 3), (None, 1, 5.0, 4), (7, 1, 5.0, 5)],
        "object_id long, room_type_id long, square double, arrival long",
    )
    t = Tables.of(spark, listings=listings)
    got = {r["arrival"]: (r["accepted"], r["area_left"])
           for r in rules.check_room_area(t, new, existing).collect()}
    # 37 + 85 − 108 = 14 over; the first room of listing 3 alone is 99 − 10 = 89 over, and
    # the second sees 99 + 1 − 10 = 90 over; no listing or no object id passes.
    assert got == {1: (False, -14), 2: (False, -89), 3: (False, -90), 4: (True, None), 5: (True, None)}


def test_bonus_insert_then_delete_restores_the_balance(spark):
    new = {"id": 900, "object_id": 1, "sale_date": dt.date(2023, 1, 5), "realtor_id": 5,
           "cost": 19_822_000.0}
    changes = spark.createDataFrame(
        [
            (1, "INSERT", None, new, dt.datetime(2023, 1, 5), "u"),
            (2, "INSERT", None, new, dt.datetime(2023, 1, 5), "u"),
            (3, "DELETE", new, None, dt.datetime(2023, 1, 6), "u"),
            # a delete for a realtor that has no bonus row yet is rejected
            (0, "DELETE", dict(new, realtor_id=6), None, dt.datetime(2023, 1, 4), "u"),
            # an insert with a missing price is rejected as incomplete
            (4, "INSERT", None, dict(new, cost=None), dt.datetime(2023, 1, 7), "u"),
        ],
        FEED,
    )
    balances, rejected = rules.bonus_ledger(changes)
    assert {r["realtor_id"]: r["bonus"] for r in balances.collect()} == {
        5: pytest.approx(991_100.0)
    }
    assert sorted((r["seq"], r["reason"]) for r in rejected.collect()) == [
        (0, "no_bonus_row"), (4, "incomplete")
    ]
    insert_then_delete = changes.filter("seq IN (1, 3)")
    assert rules.bonus_ledger(insert_then_delete)[0].first()["bonus"] == pytest.approx(0.0)


def test_derive_cost_passports_phones_ratings_names(spark):
    listings = frame(spark, [listing(1, square=2.0, cost_per_m2=50.0), listing(2, square=None)],
                     LISTING)
    realtors = frame(
        spark,
        [
            realtor(1, passport="1253 12122", contacts="79992223311"),
            realtor(2, passport="abcd efghij", s_name="Nikitin", f_name="Oleg", t_name="Evgenievich"),
            realtor(3, passport=None, contacts=None, t_name="Евгеньевич\n"),
            realtor(4, s_name="Никитин", f_name="Олег", t_name="Евгеньевич", contacts="79"),
            realtor(5, t_name=None),
        ],
        REALTOR,
    )
    t = Tables.of(spark, listings=listings, realtors=realtors,
                  ratings=spark.createDataFrame([(1, 1, None, 1, 6.0), (2, 1, None, 1, 5.0),
                                                 (3, 1, None, 1, None), (4, 1, None, 1, -1.0)],
                                                DDL["ratings"]))
    assert {r["id"]: r["cost"] for r in rules.derive_cost(t).collect()} == {1: 100.0, 2: None}
    assert [r["id"] for r in rules.check_passports(t).collect()] == [1]
    phones = {r["id"]: r["contacts"] for r in rules.format_phones(t).collect()}
    assert phones[1] == "+7 (999) 222 33 11 "
    assert phones[3] == "+ ()    "
    assert phones[4] == "+7 (9)    "
    assert sorted(r["id"] for r in rules.check_rating_range(t).collect()) == [1, 4]
    # Latin letters, a trailing newline and a missing part fail; the Cyrillic name passes.
    assert sorted(r["id"] for r in rules.check_full_names(t).collect()) == [2, 3, 5]


def _swipe(i, rid, ts, kind):
    return dict(id=i, realtor_id=rid, action_time=dt.datetime.fromisoformat(ts), action_type=kind,
                recorded_at=dt.datetime.fromisoformat(ts))


def test_attendance_rules_and_exact_boundaries(spark):
    swipes = [
        _swipe(1, 1, "2024-01-08 09:10:00", 1),
        _swipe(2, 2, "2024-01-08 09:00:00", 1),
        _swipe(3, 2, "2024-01-08 13:00:00", 2),
        _swipe(4, 2, "2024-01-08 14:00:00", 1),
        _swipe(5, 2, "2024-01-08 18:00:00", 2),
        _swipe(5, 2, "2024-01-08 18:00:00", 2),
        _swipe(6, 3, "2024-01-08 08:00:00", 1),
        _swipe(7, 3, "2024-01-08 13:30:00", 2),
        _swipe(8, 3, "2024-01-08 14:15:00", 1),
        _swipe(9, 3, "2024-01-08 19:00:00", 2),
        _swipe(10, 99, "2024-01-08 10:00:00", 1),
    ]
    t = Tables.of(
        spark,
        badge_events=frame(spark, swipes, BADGE),
        realtors=frame(spark, [realtor(1), realtor(2), realtor(3, late_arrivals=None, overtime=5)],
                       REALTOR),
    )
    got = {r["id"]: (r["late_arrivals"], r["overtime"]) for r in workforce.attendance_totals(t).collect()}
    assert got == {1: (600, 0), 2: (0, 0), 3: (900, 5 + 3600 + 1800 + 3600)}


def _week(rid, start_id, times):
    rows = []
    for day in range(5):
        date = dt.date(2024, 1, 8) + dt.timedelta(days=day)
        for k, (clock, kind) in enumerate(times):
            rows.append(_swipe(start_id + day * 10 + k, rid, f"{date} {clock}", kind))
    return rows


def test_hours_worked_and_under_hours(spark):
    good = _week(1, 0, [("08:59:33", 1), ("13:01:00", 2), ("13:45:00", 1), ("20:00:00", 2)])
    bad = _week(2, 1000, [("11:21:10", 1), ("12:00:00", 2), ("14:10:00", 1), ("17:00:00", 2)])
    t = Tables.of(spark, badge_events=frame(spark, good + bad, BADGE))
    hours = {r["realtor_id"]: r["seconds_worked"] for r in workforce.hours_worked(t, "2024-01-08").collect()}
    assert hours[1] == 184_935
    assert hours[2] == 5 * (2330 + 10200)
    assert [r["realtor_id"] for r in workforce.under_hours(t, "2024-01-08", 40).collect()] == [2]


def test_payroll_perfect_month(spark):
    t = Tables.of(
        spark,
        realtors=frame(spark, [realtor(i) for i in range(1, 6)], REALTOR),
        badge_events=frame(spark, [], BADGE),
    )
    got = sorted((r["id"], r["salary_total"]) for r in workforce.monthly_payroll(t, 1).collect())
    assert [v for _, v in got] == [Decimal("23000.00"), Decimal("20500.00"), Decimal("23000.00"),
                                   Decimal("20500.00"), Decimal("23000.00")]


def test_payroll_lateness_tiers_and_null_base(spark):
    t = Tables.of(
        spark,
        realtors=frame(spark, [
            realtor(1, base_salary=Decimal("20000.00"), late_arrivals=1200),
            realtor(2, base_salary=Decimal("10000.00"), late_arrivals=7200),
            realtor(3, base_salary=None),
            realtor(4, base_salary=Decimal("30000.00"), overtime=7200),
        ], REALTOR),
        badge_events=frame(spark, [], BADGE),
    )
    got = {r["id"]: r["salary_total"] for r in workforce.monthly_payroll(t, 2).collect()}
    # Ranks by base, NULL first: 3, 4, 1, 2.  Month 2 rewards even ranks (4 and 2).
    # Mean base 20000: only realtor 2 is below it (C = 500).  Company overtime > 0 (D = 0).
    assert got[3] is None
    assert got[4] == Decimal("30000") + Decimal("30000") * Decimal("1.2") + 200 + Decimal("7500")
    assert got[1] == Decimal("20000") + Decimal("20000") * Decimal("0.9") + 200
    assert got[2] == Decimal("10000") + Decimal("10000") * Decimal("-1.4") + 500 + Decimal("2500")


def test_idle_realtors_not_in_semantics(spark):
    realtors = frame(spark, [realtor(1), realtor(2)], REALTOR)
    sold = [dict(id=1, object_id=1, sale_date=dt.date(2022, 3, 1), realtor_id=1, cost=1.0)]
    t = Tables.of(spark, realtors=realtors, deals=frame(spark, sold, DEAL))
    assert [r["id"] for r in market.idle_realtors(t).collect()] == [2]
    with_null = sold + [dict(id=2, object_id=1, sale_date=dt.date(2022, 4, 1), realtor_id=None,
                             cost=1.0)]
    t = Tables.of(spark, realtors=realtors, deals=frame(spark, with_null, DEAL))
    assert market.idle_realtors(t).count() == 0


def test_max_sale_ppm_equals_the_product(spark):
    listings = frame(spark, [listing(1, square=40.0), listing(2, square=-5.0), listing(3, square=0.0),
                             listing(4, square=None), listing(5, square=80.0)], LISTING)
    for costs in ([5e6, -2e6, None], [-3e6, -1e6], [2e6, 7e6]):
        deals = frame(spark, [dict(id=i, cost=c) for i, c in enumerate(costs)], DEAL)
        t = Tables.of(spark, listings=listings, deals=deals, **lookups(spark))
        got = search.max_sale_ppm(t, "Квартира", "Заречье").first()["max_ppm"]
        pairs = [c / s for c in costs if c is not None
                 for s in (40.0, -5.0, 80.0)]
        assert got == pytest.approx(max(pairs))


def test_avg_rating_sold_by_weights_each_rating_by_matching_deals(spark):
    listings = frame(spark, [listing(1), listing(2), listing(3, type_id=2)], LISTING)
    ratings = spark.createDataFrame(
        [(1, 1, None, 4, 2.0), (2, 1, None, 4, 4.0), (3, 2, None, 4, 10.0), (4, 3, None, 4, 1.0),
         (5, 1, None, 1, 9.0), (6, 2, None, 4, None)], DDL["ratings"])
    deals = frame(spark, [
        dict(id=1, object_id=1, realtor_id=1), dict(id=2, object_id=1, realtor_id=1),
        dict(id=2, object_id=1, realtor_id=1), dict(id=3, object_id=2, realtor_id=1),
        dict(id=4, object_id=3, realtor_id=1), dict(id=5, object_id=2, realtor_id=2)], DEAL)
    realtors = frame(spark, [realtor(1, f_name="Глеб"), realtor(2, f_name=" Глеб")], REALTOR)
    t = Tables.of(spark, listings=listings, ratings=ratings, deals=deals, realtors=realtors,
                  **lookups(spark))
    got = search.avg_rating_sold_by(t).first()["avg_rate"]
    # pairs: listing 1 has two matching deals × ratings 2, 4; listing 2 one deal × rating 10
    assert got == pytest.approx((2 * 2 + 4 * 2 + 10) / 5)


def row(i, c):
    return {"id": i, "object_id": None, "sale_date": None, "realtor_id": None, "cost": c}


def test_update_replaces_and_delete_removes_by_latest_seq(spark):
    snapshot = frame(spark, [dict(id=1, cost=1.0), dict(id=2, cost=2.0), dict(id=3, cost=3.0)], DEAL)
    changes = spark.createDataFrame(
        [
            (1, "UPDATE", row(1, 1.0), row(4, 40.0), dt.datetime(2023, 1, 1), "u"),
            (2, "DELETE", row(2, 2.0), None, dt.datetime(2023, 1, 1), "u"),
            (3, "INSERT", None, row(2, 20.0), dt.datetime(2023, 1, 1), "u"),
            (5, "DELETE", row(9, 9.0), None, dt.datetime(2023, 1, 1), "u"),
            (4, "UPDATE", row(3, 3.0), row(3, 30.0), dt.datetime(2023, 1, 1), "u"),
        ],
        FEED,
    )
    got = {r["id"]: r["cost"] for r in merge_deal_changes(snapshot, changes).collect()}
    assert got == {2: 20.0, 3: 30.0, 4: 40.0}


# Grammatical spellings, worked out by hand.
GRAMMATICAL = {
    1: "один рубль",
    21000: "двадцать одна тысяча рублей",
    2000000: "два миллиона рублей",
    1745641: "один миллион семьсот сорок пять тысяч шестьсот сорок один рубль",
    12000: "двенадцать тысяч рублей",
    0: "ноль рублей",
    11: "одиннадцать рублей",
    112: "сто двенадцать рублей",
    2001: "две тысячи один рубль",
    5000000000: "пять миллиардов рублей",
    -3: "минус три рубля",
    14000000: "четырнадцать миллионов рублей",
    11000: "одиннадцать тысяч рублей",
    13011: "тринадцать тысяч одиннадцать рублей",
    2**31: "два миллиарда сто сорок семь миллионов четыреста восемьдесят три тысячи шестьсот сорок восемь рублей",
    10**12: "один триллион рублей",
    9 * 10**18: "девять квинтиллионов рублей",
}


def test_amounts_in_words(spark):
    deals = frame(spark, [dict(id=i, cost=float(v)) for i, v in enumerate(GRAMMATICAL)], DEAL)
    got = {r["amount"]: r["amount_words"] for r in pricing.spell_sale_amounts(
        Tables.of(spark, deals=deals)).collect()}
    assert got == {float(k): v for k, v in GRAMMATICAL.items()}


def img(i, o, r, c):
    return {"id": i, "object_id": o, "sale_date": dt.date(2023, 1, 1), "realtor_id": r, "cost": c}


def test_already_sold_and_net_bonuses(spark):
    deals = frame(spark, [dict(id=1, object_id=10), dict(id=2, object_id=11),
                          dict(id=3, object_id=11)], DEAL)
    changes = spark.createDataFrame(
        [
            (1, "INSERT", None, img(5, 10, 7, 1000.0), dt.datetime(2023, 1, 2), "u"),
            (2, "UPDATE", img(1, 10, 7, 1000.0), img(1, 10, 8, 3000.0), dt.datetime(2023, 1, 3), "u"),
            (3, "INSERT", None, img(6, 12, 8, 2000.0), dt.datetime(2023, 1, 4), "u"),
            (4, "UPDATE", img(2, 11, 8, 500.0), img(2, 11, 8, 600.0), dt.datetime(2023, 1, 5), "u"),
        ],
        FEED,
    )
    t = Tables.of(spark, deals=deals, deal_changes=changes)
    assert sorted(r["seq"] for r in rules.check_already_sold(t).collect()) == [1, 4]
    net = {r["realtor_id"]: r["bonus"] for r in rules.accrue_bonuses_net(t).collect()}
    # 7: +50 (seq 1) −50 (seq 2 reverses); 8: +150 (seq 2) +100 (seq 3) −25 +30 (seq 4)
    assert net == {7: pytest.approx(0.0), 8: pytest.approx(255.0)}


def test_criteria_sharing_a_name_are_pooled(spark):
    criteria = spark.createDataFrame([(1, "Чистота"), (2, "Чистота"), (3, "Соседи")], DDL["criteria"])
    ratings = spark.createDataFrame(
        [(1, 5, None, 1, 2.0), (2, 5, None, 2, 4.0), (3, 5, None, 2, 6.0), (4, 5, None, 3, 1.0)],
        DDL["ratings"],
    )
    listings = frame(spark, [listing(5)], LISTING)
    t = Tables.of(spark, criteria=criteria, ratings=ratings, listings=listings,
                  districts=lookups(spark)["districts"])
    got = {r["criterion"]: r["avg_rate"] for r in finance.criterion_averages(t).collect()}
    assert got == {"Чистота": 4.0, "Соседи": 1.0}
    ranges = {r["criterion"]: (r["max_rate"], r["min_rate"])
              for r in reports.rating_range_by_object_criterion(t).collect()}
    assert ranges == {"Чистота": (6.0, 2.0), "Соседи": (1.0, 1.0)}


def test_strict_checks_raise_on_the_first_offender(spark):
    realtors = frame(spark, [realtor(1, passport="12 34"), realtor(2)], REALTOR)
    t = Tables.of(spark, realtors=realtors)
    with pytest.raises(rules.RuleViolation):
        rules.check_passports(t, strict=True)
    clean = Tables.of(spark, realtors=frame(spark, [realtor(2)], REALTOR))
    assert rules.check_passports(clean, strict=True).count() == 0


def test_room_area_matches_a_brute_force_replay(spark, data_dir):
    import os

    t = Tables.read(spark, os.path.join(data_dir, "odd"))
    new = t.rooms.withColumn("arrival", F.monotonically_increasing_id())
    got = {r["arrival"]: (r["accepted"], r["area_left"])
           for r in rules.check_room_area(t, new).collect()}
    areas = {r["id"]: r["square"] for r in t.listings.select("id", "square").collect()}
    seen: dict[int, list[float]] = {}
    for r in sorted(new.collect(), key=lambda r: r["arrival"]):
        obj, sq = r["object_id"], r["square"]
        if obj is None:
            want = (True, None)
        else:
            earlier = [x for x in seen.get(obj, []) if x is not None]
            if sq is None or areas.get(obj) is None:
                want = (True, None)
            else:
                excess = Decimal(str(sq)) + sum(Decimal(str(x)) for x in earlier) - Decimal(str(areas[obj]))
                want = (excess <= 0, float(-excess))
            seen.setdefault(obj, []).append(sq)
        assert got[r["arrival"]] == want, (r, got[r["arrival"]], want)


def test_late_changes_give_a_new_version(spark, tmp_path):
    image = dict(id=1, object_id=1, sale_date=None, realtor_id=1, cost=5.0)
    change = lambda seq, i: (seq, "INSERT", None, image | {"id": i}, None, None)
    deals = spark.createDataFrame([], DDL["deals"])
    feed = [change(1, 11), change(5, 15)]
    written = []
    for rows in (feed, feed, [*feed, change(3, 13)]):  # the last row comes late, with a lower seq
        t = Tables.of(spark, deals=deals, deal_changes=spark.createDataFrame(rows, DDL["deal_changes"]))
        written.append(changes_module.apply_deal_changes_to(t, str(tmp_path)))
    assert written[0] == written[1] != written[2]
    assert sorted(r["id"] for r in spark.read.parquet(written[2]).collect()) == [11, 13, 15]


def test_audit_times_do_not_depend_on_the_session_time_zone(spark):
    feed = spark.createDataFrame([(1,)], "seq long").selectExpr(
        "seq", "timestamp_ntz '2023-03-12 02:30:05' AS ts", "'INSERT' AS op", "'ann' AS user")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # has no 02:30 on that day
    try:
        assert changes_module.audit_rows(feed).first()["event_time"] == "02:30:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_districts_sharing_a_name_are_pooled(spark):
    districts = spark.createDataFrame([(1, "Заречье"), (2, "Заречье"), (3, "Ольховка")],
                                      DDL["districts"])
    listings = frame(spark, [listing(1, district_id=1, square=40.0),
                             listing(2, district_id=2, square=80.0),
                             listing(3, district_id=3, square=10.0)], LISTING)
    t = Tables.of(spark, districts=districts, listings=listings)
    counts = {r["district"]: r["n_listings"] for r in reports.count_by_district(t).collect()}
    assert counts == {"Заречье": 2, "Ольховка": 1}
    areas = {r["district"]: r["avg_square"] for r in reports.avg_area_by_district(t).collect()}
    assert areas == {"Заречье": 60.0, "Ольховка": 10.0}
    assert [r["district"] for r in market.spacious_districts(t, above=50).collect()] == ["Заречье"]


def deal(i, obj, day, cost, agent=1):
    return dict(id=i, object_id=obj, sale_date=day and dt.date.fromisoformat(day), realtor_id=agent, cost=cost)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_mortgage_payment_of_one_listing(spark):
    listings = frame(spark, [listing(1, cost=2_200_000.0), listing(2, cost=None), listing(3, cost=1_000_000.0)], LISTING)
    t = Tables.of(spark, listings=listings)
    # Two payments at 1 % a month on 1,200,000: 12,000 + 1,200,000 / 2.01.
    got = dict(rows_of(finance.mortgage_payments(t, percent=12, months=2)))
    assert got == {1: pytest.approx(12_000 + 1_200_000 / 2.01), 2: None, 3: 0.0}
    assert [r["id"] for r in finance.mortgage_payments(t, object_id=3).collect()] == [3]
    assert finance.mortgage_payments(t, percent=0).first()["payment"] is None


def test_sale_change_and_term_by_hand(spark):
    listings = [listing(1, cost=800_000.0, list_date=dt.date(2020, 1, 31)), listing(2, cost=0.0), listing(3, cost=None)]
    deals = [deal(1, 1, "2020-03-30", 801_000.0), deal(1, 1, "2020-03-30", 801_000.0), deal(2, 2, "2019-11-01", 5.0), deal(3, 3, None, 5.0), deal(4, 9, "2020-01-01", 5.0)]
    t = Tables.of(spark, listings=frame(spark, listings, LISTING), deals=frame(spark, deals, DEAL))
    # 1/800 is 0.125 %, which rounds up; 30 March is a day short of two months.
    assert rows_of(finance.sale_change_and_term(t)) == [(1, 1, 0.13, 1), (2, 2, None, -2), (3, 3, None, None)]
    assert rows_of(finance.sale_change_and_term(t, object_id=2)) == [(2, 2, None, -2)]


def test_recent_bargains_by_hand(spark):
    listings = [listing(1, cost=1_000_000.0, status=False), listing(2, cost=3_000_000.0), listing(3, cost=1_000_000.0, status=None)]
    days = ["2023-11-01", "2023-11-02", "2023-08-01", "2023-07-02", "2023-07-01", None]
    deals = [deal(k, 1, day, 1.0) for k, day in enumerate(days)] + [deal(9, 2, "2023-10-01", 1.0), deal(8, 3, "2023-10-01", 1.0), deal(8, 3, "2023-10-01", 1.0)]
    t = Tables.of(spark, **lookups(spark), listings=frame(spark, listings, LISTING), deals=frame(spark, deals, DEAL))
    # One to four whole months before 1 December; listing 2 is above the mean.
    assert rows_of(market.recent_bargains(t)) == [
        (0, "addr 1", "продано"), (2, "addr 1", "продано"), (3, "addr 1", "продано"), (8, "addr 3", None),
    ]


def test_rating_grades_at_their_bounds(spark):
    rates = [(1, 9.0), (2, 8.5), (2, 9.4), (3, 6.0), (4, 5.99), (5, None), (None, 9.0)]
    ratings = frame(spark, [dict(id=k, object_id=o, parameter_id=4, rate=r) for k, (o, r) in enumerate(rates)], DDL["ratings"])
    t = Tables.of(spark, **lookups(spark), ratings=ratings)
    got = {r["object_id"]: r["grade"] for r in market.rating_grades(t).collect()}
    assert got == {1: "5 из 5", 2: "4 из 5", 3: "2 из 5", 4: "1 из 5", 5: "1 из 5"}
    assert market.rating_grades(t, object_id=3).first()["verdict"] == "удовлетворительно"


def test_price_history_against_the_current_price(spark):
    history = spark.createDataFrame(
        [(1, 1, 25_000.0), (2, 1, 20_000.0), (3, 1, None), (4, 2, 10_000.0), (5, 7, 1.0)], "seq long, object_id long, new_price double"
    ).withColumn("date_changed", F.lit(None).cast("timestamp"))
    t = Tables.of(spark, listings=frame(spark, [listing(1), listing(2)], LISTING))
    got = pricing.price_history_report(t, history).select("seq", "diff_price", "diff_percent", "warning")
    assert rows_of(got) == [
        (1, 5_000.0, 25.0, "Увеличение цены"), (2, 0.0, 0.0, "Цена не изменилась"),
        (3, None, None, "Цена не изменилась"), (4, -10_000.0, -50.0, "Уменьшение цены"),
    ]
    assert {r["seq"] for r in pricing.price_history_report(t, history, object_id=2).collect()} == {4}


def test_commission_of_one_surname(spark):
    realtors = [realtor(1), realtor(2, s_name="Петров"), realtor(3)]
    deals = [deal(1, 1, "2022-12-31", 100.0, 1), deal(2, 1, "2022-01-01", 200.0, 3), deal(3, 1, "2023-01-01", 400.0, 1)]
    t = Tables.of(spark, realtors=frame(spark, realtors, REALTOR), deals=frame(spark, deals, DEAL))
    assert rows_of(finance.commission_pay(t, s=0.5, r=10)) == [("Иванов", 160.0), ("Петров", None)]
    assert rows_of(finance.commission_pay(t, s=0.5, r=10, surname="Петров")) == [("Петров", None)]
    assert {r["realtor_id"] for r in finance.record_commission(t, surname="Иванов").collect()} == {1, 3}


def test_a_listing_filter_reaches_the_scan(spark, data_dir):
    t = Tables.read(spark, f"{data_dir}/sf0.001")
    plan = finance.property_tax(t, object_id=7)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(id,7)" in plan


def test_lookup_rows_follow_the_files_of_a_folder(spark, tmp_path):
    target = str(tmp_path / "districts.parquet")
    for k, name in enumerate(("Заречье", "Ольховка"), 1):
        spark.createDataFrame([(k, name)], DDL["districts"]).coalesce(1).write.mode("append").parquet(target)
        assert len(Tables.read(spark, str(tmp_path)).lookup_rows("districts")) == k
