"""Attendance and payroll from badge swipes.

Swipe rules work on the time of day in seconds.  Swipes are deduplicated
(re-delivered copies share an id), scored one by one with column
expressions, summed per realtor with a partial aggregate, and only then
joined to the realtors.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.functions.exprs import seconds_of_day, timestamp_lit
from estate_analytics.operators.ordering import global_row_number
from estate_analytics.sources.sinks import append_table, write_table
from estate_analytics.sources.tables import Tables

SWIPE_IN, SWIPE_OUT = 1, 2
# Working day boundaries in seconds since midnight.
WORK_START = 9 * 3600
LUNCH_START = 13 * 3600
LUNCH_END = 14 * 3600
WORK_END = 18 * 3600


def swipe_late_seconds(action_type: Column, t: Column) -> Column:
    """Lateness a swipe adds: entering after 09:00 before lunch, or after 14:00."""
    return (
        F.when((action_type == SWIPE_IN) & (t > WORK_START) & (t < LUNCH_START), t - WORK_START)
        .when((action_type == SWIPE_IN) & (t > LUNCH_END) & (t < WORK_END), t - LUNCH_END)
        .otherwise(F.lit(0))
    ).cast("long")


def swipe_overtime_seconds(action_type: Column, t: Column) -> Column:
    """Overtime a swipe adds: entering before 09:00, leaving late for lunch or after 18:00."""
    return (
        F.when((action_type == SWIPE_IN) & (t < WORK_START), WORK_START - t)
        .when((action_type == SWIPE_OUT) & (t > LUNCH_START) & (t < LUNCH_END), t - LUNCH_START)
        .when((action_type == SWIPE_OUT) & (t > WORK_END), t - WORK_END)
        .otherwise(F.lit(0))
    ).cast("long")


def swipe_scores(events: DataFrame) -> DataFrame:
    """realtor_id with the late and overtime seconds of each swipe."""
    t = seconds_of_day("action_time")
    a = F.col("action_type")
    return events.select(
        "realtor_id",
        swipe_late_seconds(a, t).alias("late"),
        swipe_overtime_seconds(a, t).alias("over"),
    )


def swipe_totals(events: DataFrame) -> DataFrame:
    """Per realtor: summed late and overtime seconds of the given (deduplicated) swipes."""
    return swipe_scores(events).groupBy("realtor_id").agg(
        F.sum("late").alias("late_seconds"), F.sum("over").alias("overtime_seconds")
    )


def attendance_totals(t: Tables) -> DataFrame:
    """Every realtor's stored late and overtime seconds plus those of the swipes."""
    sums = swipe_totals(t.unique_badge_events()).withColumnRenamed("realtor_id", "id")
    return t.realtors.select("id", "late_arrivals", "overtime").join(sums, "id", "left").select(
        "id",
        (F.coalesce("late_arrivals", F.lit(0)) + F.coalesce("late_seconds", F.lit(0)))
        .cast("long").alias("late_arrivals"),
        (F.coalesce("overtime", F.lit(0)) + F.coalesce("overtime_seconds", F.lit(0)))
        .cast("long").alias("overtime"),
    )


_SOD = "(hour(action_time) * 3600 + minute(action_time) * 60 + second(action_time))"

ATTENDANCE_TOTALS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM badge_events),
s AS (
  SELECT realtor_id,
    sum(CASE WHEN action_type = 1 AND {_SOD} > 32400 AND {_SOD} < 46800 THEN {_SOD} - 32400
             WHEN action_type = 1 AND {_SOD} > 50400 AND {_SOD} < 64800 THEN {_SOD} - 50400
             ELSE 0 END) AS late,
    sum(CASE WHEN action_type = 1 AND {_SOD} < 32400 THEN 32400 - {_SOD}
             WHEN action_type = 2 AND {_SOD} > 46800 AND {_SOD} < 50400 THEN {_SOD} - 46800
             WHEN action_type = 2 AND {_SOD} > 64800 THEN {_SOD} - 64800
             ELSE 0 END) AS over
  FROM e GROUP BY realtor_id)
SELECT r.id, CAST(coalesce(r.late_arrivals, 0) + coalesce(s.late, 0) AS BIGINT) AS late_arrivals,
       CAST(coalesce(r.overtime, 0) + coalesce(s.over, 0) AS BIGINT) AS overtime
FROM realtors r LEFT JOIN s ON s.realtor_id = r.id
"""


def updated_realtors(t: Tables) -> DataFrame:
    """The realtors table with late_arrivals and overtime replaced by attendance_totals."""
    totals = attendance_totals(t).select(
        "id", F.col("late_arrivals").alias("_late"), F.col("overtime").alias("_over")
    )
    return (
        t.realtors.join(totals, "id")
        .withColumn("late_arrivals", F.col("_late"))
        .withColumn("overtime", F.col("_over"))
        .select(*t.realtors.columns)
    )


def attendance_totals_to(t: Tables, realtors_path: str) -> DataFrame:
    """Write the realtors snapshot with updated attendance totals to a new location."""
    write_table(updated_realtors(t), realtors_path)
    return t.spark.read.parquet(realtors_path)


def hours_worked(t: Tables, week_start: str = "2024-01-08", days: int = 7) -> DataFrame:
    """Per realtor: out-swipe times of day minus in-swipe times, |date − week_start| < days.

    The window therefore spans 13 days centred on week_start, and unpaired
    swipes are not repaired.  NULL when one kind of swipe is absent.
    """
    start = dt.date.fromisoformat(week_start)
    return _seconds_between(t, start - dt.timedelta(days=days - 1), start + dt.timedelta(days=days - 1))


def hours_worked_in_week(t: Tables, week_start: str = "2024-01-08") -> DataFrame:
    """Per realtor: seconds in the office in the seven days starting at week_start."""
    start = dt.date.fromisoformat(week_start)
    return _seconds_between(t, start, start + dt.timedelta(days=6))


def _seconds_between(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Out-swipe minus in-swipe times of day per realtor, swipe dates in [lo, hi].

    The date window is a timestamp range, so it reaches the Parquet scan.
    """
    start = timestamp_lit(f"{lo.isoformat()} 00:00:00")
    stop = timestamp_lit(f"{(hi + dt.timedelta(days=1)).isoformat()} 00:00:00")
    t_sec = seconds_of_day("action_time")
    a = F.col("action_type")
    return (
        t.unique_badge_events()
        .filter((F.col("action_time") >= start) & (F.col("action_time") < stop))
        .groupBy("realtor_id")
        .agg(
            (
                F.sum(F.when(a == SWIPE_OUT, t_sec)) - F.sum(F.when(a == SWIPE_IN, t_sec))
            ).alias("seconds_worked")
        )
    )


HOURS_WORKED_SQL = f"""
SELECT realtor_id,
  CAST(sum(CASE WHEN action_type = 2 THEN {_SOD} END) - sum(CASE WHEN action_type = 1 THEN {_SOD} END)
       AS BIGINT) AS seconds_worked
FROM (SELECT DISTINCT * FROM badge_events)
WHERE abs(CAST(action_time AS DATE) - DATE '2024-01-08') < 7
GROUP BY realtor_id
"""


HOURS_WORKED_IN_WEEK_SQL = HOURS_WORKED_SQL.replace(
    "abs(CAST(action_time AS DATE) - DATE '2024-01-08') < 7",
    "CAST(action_time AS DATE) BETWEEN DATE '2024-01-08' AND DATE '2024-01-14'",
)


def under_hours(t: Tables, week_start: str = "2024-01-08", hours: float = 40) -> DataFrame:
    """Realtors whose hours_worked total is known and below ``hours``."""
    return hours_worked(t, week_start).filter(F.col("seconds_worked") < hours * 3600).select(
        "realtor_id"
    )


UNDER_HOURS_SQL = f"""
SELECT realtor_id FROM (
  SELECT realtor_id,
    sum(CASE WHEN action_type = 2 THEN {_SOD} END) - sum(CASE WHEN action_type = 1 THEN {_SOD} END)
      AS s
  FROM (SELECT DISTINCT * FROM badge_events)
  WHERE abs(CAST(action_time AS DATE) - DATE '2024-01-08') < 7
  GROUP BY realtor_id)
WHERE s < 40 * 3600
"""


def _dec(value: str) -> Column:
    return F.lit(Decimal(value))


def monthly_payroll(t: Tables, month: int = 1, reward_no_lateness: bool = False) -> DataFrame:
    """Each realtor's pay for a month: base + base·A·B + C + D + base·E, to 2 decimals.

    A and B come from the realtor's lateness and overtime after the swipes
    are added; C compares the base with the company's mean base; D rewards a
    company without overtime; E goes to every other position in the ranking
    by base (highest first, NULL bases first, ties by id).  All arithmetic is
    exact decimal.  The company-wide terms are one-row subqueries.  With
    ``reward_no_lateness`` the company-wide 300 goes to a company without
    lateness instead of one without overtime.
    """
    realtors = updated_realtors(t).select(
        "id", F.col("base_salary").alias("base"), F.col("late_arrivals").alias("late"),
        F.col("overtime").alias("over"),
    )
    mean_base = t.realtors.agg(F.round(F.avg("base_salary"), 2)).scalar()
    ranked = global_row_number(
        realtors, [F.col("base").desc_nulls_first(), F.col("id").asc()], name="rank"
    )
    # The ranked rows come from a checkpoint, so the company total reads them
    # instead of recomputing the attendance totals.
    company_overtime = ranked.agg(F.sum("late" if reward_no_lateness else "over")).scalar()
    late, over, base = F.col("late"), F.col("over"), F.col("base")
    tenth_hours = F.floor(late / 600)
    a = (
        F.when(late == 0, _dec("1"))
        .when(late > 3600, _dec("1") - _dec("0.2") * tenth_hours)
        .otherwise(_dec("1") - _dec("0.05") * tenth_hours)
    )
    b = F.when(late == 0, _dec("1") + _dec("0.1") * F.floor(over / 3600)).otherwise(_dec("1"))
    c = F.when(base < mean_base, _dec("500")).otherwise(_dec("200"))
    d = F.when(company_overtime == 0, _dec("300")).otherwise(_dec("0"))
    e = F.when(F.col("rank") % 2 == month % 2, _dec("0.25")).otherwise(_dec("0"))
    total = base + base * a * b + c + d + base * e
    return ranked.select("id", F.round(total, 2).cast("decimal(19,2)").alias("salary_total"))


MONTHLY_PAYROLL_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM badge_events),
s AS (
  SELECT realtor_id,
    sum(CASE WHEN action_type = 1 AND {_SOD} > 32400 AND {_SOD} < 46800 THEN {_SOD} - 32400
             WHEN action_type = 1 AND {_SOD} > 50400 AND {_SOD} < 64800 THEN {_SOD} - 50400
             ELSE 0 END) AS late,
    sum(CASE WHEN action_type = 1 AND {_SOD} < 32400 THEN 32400 - {_SOD}
             WHEN action_type = 2 AND {_SOD} > 46800 AND {_SOD} < 50400 THEN {_SOD} - 46800
             WHEN action_type = 2 AND {_SOD} > 64800 THEN {_SOD} - 64800
             ELSE 0 END) AS over
  FROM e GROUP BY realtor_id),
r AS (
  SELECT r.id, r.base_salary AS base,
         coalesce(r.late_arrivals, 0) + coalesce(s.late, 0) AS late,
         coalesce(r.overtime, 0) + coalesce(s.over, 0) AS over,
         row_number() OVER (ORDER BY r.base_salary DESC NULLS FIRST, r.id) AS rk
  FROM realtors r LEFT JOIN s ON s.realtor_id = r.id),
k AS (
  SELECT *,
    CASE WHEN late = 0 THEN 1.0
         WHEN late > 3600 THEN 1 - 0.2 * floor(late / 600)
         ELSE 1 - 0.05 * floor(late / 600) END AS a,
    CASE WHEN late = 0 THEN 1 + 0.1 * floor(over / 3600) ELSE 1.0 END AS b,
    CASE WHEN base < (SELECT round(avg(base_salary), 2) FROM realtors) THEN 500 ELSE 200 END AS c,
    CASE WHEN (SELECT sum(over) FROM r) = 0 THEN 300 ELSE 0 END AS d,
    CASE WHEN rk % 2 = 1 THEN 0.25 ELSE 0 END AS e
  FROM r)
SELECT id, CAST(round(CAST(base AS DECIMAL(38,6)) + base * CAST(a AS DECIMAL(18,4)) * CAST(b AS DECIMAL(18,4))
                + c + d + base * CAST(e AS DECIMAL(18,4)), 2) AS DECIMAL(19,2)) AS salary_total
FROM k
"""


def monthly_payroll_punctual_company(t: Tables, month: int = 1) -> DataFrame:
    """Monthly pay where the company-wide 300 rewards a month in which nobody was late."""
    return monthly_payroll(t, month, reward_no_lateness=True)


MONTHLY_PAYROLL_PUNCTUAL_COMPANY_SQL = MONTHLY_PAYROLL_SQL.replace(
    "(SELECT sum(over) FROM r)", "(SELECT sum(late) FROM r)"
)


def monthly_payroll_to(
    t: Tables, realtors_path: str, salary_path: str, month: int = 1, year: int | None = None
) -> DataFrame:
    """Write the realtors with updated totals and append the month's payouts to the salary table."""
    attendance_totals_to(t, realtors_path)
    pay = monthly_payroll(t, month)
    rows = pay.select(
        F.col("id").alias("realtor_id"),
        F.lit(month).cast("short").alias("month"),
        F.lit(year).cast("short").alias("year"),
        F.col("salary_total").cast("double").alias("salary"),
    )
    append_table(rows, salary_path)
    return pay


def monthly_payroll_record(t: Tables, month: int = 1, year: int = 2024) -> DataFrame:
    """The month's payouts as rows of the salary table: one per realtor, NULL where the pay is unknown."""
    return monthly_payroll(t, month).select(
        F.col("id").alias("realtor_id"), F.lit(month).cast("short").alias("month"),
        F.lit(year).cast("short").alias("year"), F.col("salary_total").cast("double").alias("salary"),
    )


MONTHLY_PAYROLL_RECORD_SQL = f"""
SELECT id AS realtor_id, CAST(1 AS SMALLINT) AS month, CAST(2024 AS SMALLINT) AS year, CAST(salary_total AS DOUBLE) AS salary
FROM ({MONTHLY_PAYROLL_SQL})
"""


# -- visits -------------------------------------------------------------------

DOUBLE_SWIPE_SECONDS = 60


def office_visits(t: Tables) -> DataFrame:
    """Each stay in the office, from its first swipe; a forgotten end is filled in by office hours.

    Swipes are paired within a realtor's day.  An entry without an exit ends with
    the next swipe, the lunch break or closing time, whatever comes first; an
    exit without an entry begins with the previous swipe, the end of lunch or
    opening time, whatever comes last.
    """
    day = Window.partitionBy("realtor_id", F.to_date("action_time")).orderBy("action_time", "id")
    kind, at = F.col("action_type"), F.col("action_time")
    swipes = t.unique_badge_events().filter(kind.isin(SWIPE_IN, SWIPE_OUT)).select("id", "realtor_id", "action_time", "action_type")
    gap = at - F.lag("action_time").over(day)
    double = (F.lag("action_type").over(day) == kind) & (gap < F.make_dt_interval(secs=F.lit(DOUBLE_SWIPE_SECONDS)))
    single = swipes.withColumn("_double", F.coalesce(double, F.lit(False))).filter("NOT _double")
    paired = single.select(
        "*", F.lag("action_type").over(day).alias("type_before"), F.lag("action_time").over(day).alias("before"),
        F.lead("action_type").over(day).alias("type_after"), F.lead("action_time").over(day).alias("after"),
    ).filter((kind == SWIPE_IN) | F.coalesce(F.col("type_before") != SWIPE_IN, F.lit(True)))
    clock = lambda seconds: F.date_trunc("day", at).cast("timestamp_ntz") + F.make_dt_interval(secs=F.lit(seconds))
    later = lambda c: F.when(c > at, c)
    earlier = lambda c: F.when(c < at, c)
    whole = (kind == SWIPE_IN) & F.coalesce(F.col("type_after") == SWIPE_OUT, F.lit(False))
    closed = F.least(later(clock(LUNCH_START)), later(clock(WORK_END)), later(F.col("after")))
    opened = F.greatest(earlier(clock(WORK_START)), earlier(clock(LUNCH_END)), earlier(F.col("before")))
    visits = paired.select(
        F.col("id").alias("swipe_id"), "realtor_id",
        F.when(kind == SWIPE_OUT, F.coalesce(opened, at)).otherwise(at).alias("started"),
        F.when(whole, F.col("after")).when(kind == SWIPE_IN, F.coalesce(closed, at)).otherwise(at).alias("ended"),
        (~whole).alias("repaired"),
    )
    length = (F.col("ended") - F.col("started")).cast("interval second").cast("long")
    return visits.select("swipe_id", "realtor_id", "started", "ended", length.alias("seconds"), "repaired")


OFFICE_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM badge_events WHERE action_type IN (1, 2)),
d AS (SELECT *, CAST(action_time AS DATE) AS day FROM e),
k AS (SELECT * FROM d WINDOW w AS (PARTITION BY realtor_id, day ORDER BY action_time, id)
      QUALIFY lag(action_type) OVER w IS DISTINCT FROM action_type OR action_time - lag(action_time) OVER w >= INTERVAL 60 SECOND),
n AS (SELECT *, lag(action_type) OVER w AS pt, lag(action_time) OVER w AS p, lead(action_type) OVER w AS nt, lead(action_time) OVER w AS n
      FROM k WINDOW w AS (PARTITION BY realtor_id, day ORDER BY action_time, id)),
v AS (
  SELECT id, realtor_id, action_time AS started, n AS ended, FALSE AS repaired FROM n WHERE action_type = 1 AND nt = 2
  UNION ALL
  SELECT id, realtor_id, action_time, coalesce(
    (SELECT min(x) FROM unnest([day + INTERVAL 13 HOUR, day + INTERVAL 18 HOUR, n]) u(x) WHERE x > action_time), action_time), TRUE
  FROM n WHERE action_type = 1 AND nt IS DISTINCT FROM 2
  UNION ALL
  SELECT id, realtor_id, coalesce(
    (SELECT max(x) FROM unnest([day + INTERVAL 9 HOUR, day + INTERVAL 14 HOUR, p]) u(x) WHERE x < action_time), action_time), action_time, TRUE
  FROM n WHERE action_type = 2 AND pt IS DISTINCT FROM 1)
SELECT id AS swipe_id, realtor_id, started, ended, CAST(floor(epoch_us(ended) / 1e6 - epoch_us(started) / 1e6) AS BIGINT) AS seconds, repaired FROM v
"""
