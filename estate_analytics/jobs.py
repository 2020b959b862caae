"""One entry point per query: ``name(spark, path)`` runs it over the tables in ``path``.

``path`` is a folder holding ``<table>.parquet`` for each agency table.  Each
function reads the tables it needs with their declared schemas and returns
the query's DataFrame with the default parameters; call the functions in
``estate_analytics.plans`` and ``estate_analytics.operators`` directly to
pass other parameters or tables already in hand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators import changes
from estate_analytics.operators import maintenance
from estate_analytics.operators import quality
from estate_analytics.plans import feeds
from estate_analytics.plans import finance
from estate_analytics.plans import market
from estate_analytics.plans import pricing
from estate_analytics.plans import publishing
from estate_analytics.plans import reports
from estate_analytics.plans import rules
from estate_analytics.plans import search
from estate_analytics.plans import valuation
from estate_analytics.plans import workforce
from estate_analytics.sources import synth
from estate_analytics.sources.schemas import schema_of
from estate_analytics.sources.sinks import append_batch, append_table, write_table
from estate_analytics.sources.tables import Tables, file_version, table_row_counts

# The streaming jobs already take (spark, path); they are re-exported here.
from estate_analytics.streaming.intake import stream_deal_intake
from estate_analytics.streaming.jobs import (
    new_work_dir,
    shared_scratch,
    stream_attendance,
    stream_bonuses,
    stream_change_logs,
    stream_sale_checks,
    stream_status,
)


Job = Callable[[SparkSession, str], DataFrame]
Plan = Callable[[Tables], DataFrame]


def named_after(plan: Plan, run: Job) -> Job:
    """Give a job the name and description of the plan behind it, and keep that plan at hand as ``job.plan``."""
    run.__name__, run.__doc__, run.plan = plan.__name__, plan.__doc__, plan
    return run


def over_tables(plan: Plan) -> Job:
    """A job that runs ``plan`` with its default parameters over the tables of a folder."""
    return named_after(plan, lambda spark, path: plan(Tables.read(spark, path)))


def storing(plan: Plan, writer: Callable[[Tables, str], DataFrame]) -> Job:
    """A job that stores every table ``plan`` calls for, and returns the plan's rows from what it stored.

    ``writer`` gets the tables and a new folder in the cluster's shared scratch folder.
    """
    return named_after(plan, lambda spark, path: writer(Tables.read(spark, path), new_work_dir(spark, plan.__name__)))


def recorded(plan: Plan) -> Job:
    """A job that stores its rows in a new folder: a snapshot, change rows or quarantined ones."""
    return storing(plan, lambda t, to: append_batch(plan(t), to))


def kept_folder(spark: SparkSession, path: str) -> str:
    """The folder of the tables that jobs over the data in ``path`` keep from run to run."""
    return f"{shared_scratch(spark)}/kept-{hashlib.sha256(path.rstrip('/').encode()).hexdigest()[:16]}"


def appending(plan: Plan, table: str) -> Job:
    """A job that appends its rows to a table that it shares with other jobs and runs; returns only these rows."""
    return named_after(plan, lambda spark, path: append_batch(plan(Tables.read(spark, path)), f"{kept_folder(spark, path)}/{table}"))


def resuming(plan: Plan, merge: Callable[[Tables, str], str], table: str) -> Job:
    """A job that merges a feed into a new version of ``table``; a run after a stop takes up the finished version."""

    def run(spark: SparkSession, path: str) -> DataFrame:
        # Another delivery of the table starts versions of its own.
        _, changed, size, files = file_version(spark, f"{path}/{table}.parquet")
        return spark.read.schema(schema_of(table)).parquet(merge(Tables.read(spark, path), f"{kept_folder(spark, path)}/{table}-{changed}-{size}-{files}"))

    return named_after(plan, run)


def _store_intake(t: Tables, folder: str) -> DataFrame:
    return append_batch(rules.deal_intake_to(t, folder), f"{folder}/verdicts")


def _store_payroll(t: Tables, folder: str) -> DataFrame:
    workforce.monthly_payroll_to(t, f"{folder}/realtors", f"{folder}/salary")
    paid = t.spark.read.parquet(f"{folder}/salary")
    return paid.select(F.col("realtor_id").alias("id"), F.col("salary").cast("decimal(19,2)").alias("salary_total"))


def _store_new_sales(t: Tables, folder: str) -> DataFrame:
    """Append to a copy of the sales table, since the delivered one stays as it is."""
    write_table(t.deals, f"{folder}/deals")
    rows = append_batch(maintenance.append_with_new_ids(t), f"{folder}/appended")
    append_table(rows.select(t.deals.columns), f"{folder}/deals")
    return rows


# search
on_sale_by_floor = over_tables(search.on_sale_by_floor)
listings_above_area = over_tables(search.listings_above_area)
listings_above_rooms = over_tables(search.listings_above_rooms)
listings_below_price = over_tables(search.listings_below_price)
realtors_who_sold_rooms = over_tables(search.realtors_who_sold_rooms)
sold_by_realtor_above = over_tables(search.sold_by_realtor_above)
listings_rated_on = over_tables(search.listings_rated_on)
price_gap_by_floor = over_tables(search.price_gap_by_floor)
avg_price_for_layout = over_tables(search.avg_price_for_layout)
max_sale_by_realtor = over_tables(search.max_sale_by_realtor)
min_sale_in_period = over_tables(search.min_sale_in_period)
avg_price_in_district = over_tables(search.avg_price_in_district)
avg_price_by_build = over_tables(search.avg_price_by_build)
avg_rating_for_type = over_tables(search.avg_rating_for_type)
avg_rating_sold_by = over_tables(search.avg_rating_sold_by)
avg_sale_ppm_in_period = over_tables(search.avg_sale_ppm_in_period)
max_sale_ppm = over_tables(search.max_sale_ppm)
count_sold_by = over_tables(search.count_sold_by)
max_area_sold_above = over_tables(search.max_area_sold_above)
max_price_gap = over_tables(search.max_price_gap)

# reports
count_by_floor = over_tables(reports.count_by_floor)
count_by_district = over_tables(reports.count_by_district)
count_by_type = over_tables(reports.count_by_type)
avg_price_by_material = over_tables(reports.avg_price_by_material)
max_price_by_district = over_tables(reports.max_price_by_district)
sales_count_by_realtor = over_tables(reports.sales_count_by_realtor)
total_price_by_district = over_tables(reports.total_price_by_district)
avg_price_by_type = over_tables(reports.avg_price_by_type)
avg_rating_by_district = over_tables(reports.avg_rating_by_district)
revenue_by_realtor = over_tables(reports.revenue_by_realtor)
avg_rating_by_object_criterion = over_tables(reports.avg_rating_by_object_criterion)
avg_area_by_district = over_tables(reports.avg_area_by_district)
rating_range_by_object_criterion = over_tables(reports.rating_range_by_object_criterion)
price_gap_count_by_rooms = over_tables(reports.price_gap_count_by_rooms)

# market
below_district_ppm = over_tables(market.below_district_ppm)
busy_districts = over_tables(market.busy_districts)
well_rated_addresses = over_tables(market.well_rated_addresses)
low_volume_realtors = over_tables(market.low_volume_realtors)
years_by_listing_count = over_tables(market.years_by_listing_count)
below_district_ppm_for_type = over_tables(market.below_district_ppm_for_type)
idle_realtors = over_tables(market.idle_realtors)
spacious_districts = over_tables(market.spacious_districts)
productive_years = over_tables(market.productive_years)
monthly_premiums = over_tables(market.monthly_premiums)
small_listing_counts = over_tables(market.small_listing_counts)
rating_grades = over_tables(market.rating_grades)
room_breakdown = over_tables(market.room_breakdown)
large_by_rooms_per_district = over_tables(market.large_by_rooms_per_district)
quick_sales = over_tables(market.quick_sales)
recent_bargains = over_tables(market.recent_bargains)
yoy_sales_by_district = over_tables(market.yoy_sales_by_district)

# finance
convert_prices = over_tables(finance.convert_prices)
commission_pay = over_tables(finance.commission_pay)
record_commission = appending(finance.record_commission, "realtors_salary")
salary_extremes = over_tables(finance.salary_extremes)
sale_change_and_term = over_tables(finance.sale_change_and_term)
sale_speed = over_tables(finance.sale_speed)
criterion_averages = over_tables(finance.criterion_averages)
listings_in_ppm_range = over_tables(finance.listings_in_ppm_range)
avg_sale_price_change = over_tables(finance.avg_sale_price_change)
room_area_ratio = over_tables(finance.room_area_ratio)
multi_district_realtors = over_tables(finance.multi_district_realtors)
sold_in_but_not = over_tables(finance.sold_in_but_not)
sales_mix = over_tables(finance.sales_mix)
mortgage_payments = over_tables(finance.mortgage_payments)
property_tax = over_tables(finance.property_tax)

# pricing
mark_down_stale = storing(
    pricing.mark_down_stale, lambda t, to: pricing.mark_down_stale_to(t, f"{to}/listings", f"{to}/price_history").select("id", "cost")
)
ppm_vs_district = over_tables(pricing.ppm_vs_district)
capture_price_history = recorded(pricing.capture_price_history)
price_history_report = over_tables(pricing.price_history_report)
spell_sale_amounts = over_tables(pricing.spell_sale_amounts)

# workforce
attendance_totals = storing(
    workforce.attendance_totals, lambda t, to: workforce.attendance_totals_to(t, f"{to}/realtors").select("id", "late_arrivals", "overtime")
)
hours_worked = over_tables(workforce.hours_worked)
under_hours = over_tables(workforce.under_hours)
monthly_payroll = storing(workforce.monthly_payroll, _store_payroll)
monthly_payroll_record = appending(workforce.monthly_payroll_record, "realtors_salary")
office_visits = over_tables(workforce.office_visits)

# rules
price_deviation_alerts = over_tables(rules.price_deviation_alerts)
check_sale_status = recorded(rules.check_sale_status)
check_low_rated = recorded(rules.check_low_rated)
check_room_area = over_tables(rules.check_room_area)
derive_cost = over_tables(rules.derive_cost)
check_passports = recorded(rules.check_passports)
format_phones = over_tables(rules.format_phones)
check_rating_range = recorded(rules.check_rating_range)
check_full_names = recorded(rules.check_full_names)
deal_intake = storing(rules.deal_intake, _store_intake)
accrue_bonuses = storing(rules.accrue_bonuses, lambda t, to: rules.accrue_bonuses_to(t, f"{to}/bonuses", f"{to}/quarantine"))
publish_clean_deals = storing(rules.publish_clean_deals, lambda t, to: rules.publish_clean_deals_to(t, f"{to}/deals", f"{to}/quarantine"))

# changes
audit_log = recorded(changes.audit_log)
apply_deal_changes = resuming(changes.apply_deal_changes, changes.apply_deal_changes_to, "deals")
apply_listing_changes = resuming(changes.apply_listing_changes, changes.apply_listing_changes_to, "listings")
sync_listing_status = storing(
    changes.sync_listing_status, lambda t, to: changes.sync_listing_status_to(t, f"{to}/listings").select("id", "status")
)

# the feeds' history
asking_price_at_sale = storing(
    feeds.asking_price_at_sale, lambda t, to: append_batch(feeds.asking_price_at_sale_to(t, f"{to}/price_history"), f"{to}/sales")
)
listing_versions = storing(
    feeds.listing_versions, lambda t, to: feeds.listing_versions_to(t, f"{to}/versions", "2023-07-01 00:00:00", f"{to}/listings")
)
listing_intake = storing(feeds.listing_intake, feeds.listing_intake_to)
feed_conflicts = over_tables(feeds.feed_conflicts)

# what homes are worth
district_price_index = over_tables(valuation.district_price_index)
estimate_listing_prices = over_tables(valuation.estimate_listing_prices)
district_price_levels = storing(
    valuation.district_price_levels, lambda t, to: valuation.district_price_levels_to(t, f"{to}/summaries")
)
comparable_sales = over_tables(valuation.comparable_sales)
time_to_sale = over_tables(valuation.time_to_sale)

# quality
publish_clean_database = storing(
    publishing.publish_clean_database, lambda t, to: publishing.publish_clean_database_to(t, f"{to}/published", f"{to}/quarantine")
)
constraint_violations = recorded(quality.constraint_violations)

# maintenance
append_with_new_ids = storing(maintenance.append_with_new_ids, _store_new_sales)
update_where_listings = storing(maintenance.update_where_listings, maintenance.update_where_listings_to)
delete_where_deals = storing(maintenance.delete_where_deals, maintenance.delete_where_deals_to)

# queries that compute what the agency's reports evidently mean
yoy_sales_growth_by_district = over_tables(market.yoy_sales_growth_by_district)
avg_sale_price_change_for_type = over_tables(finance.avg_sale_price_change_for_type)
room_type_area_share = over_tables(finance.room_type_area_share)
hours_worked_in_week = over_tables(workforce.hours_worked_in_week)
check_already_sold = over_tables(rules.check_already_sold)
accrue_bonuses_net = recorded(rules.accrue_bonuses_net)
spell_sale_amounts_grammatical = over_tables(pricing.spell_sale_amounts_grammatical)
max_sale_ppm_on_listing = over_tables(search.max_sale_ppm_on_listing)
monthly_payroll_punctual_company = over_tables(workforce.monthly_payroll_punctual_company)
load_typed_tables = over_tables(table_row_counts)

# synthetic data
generate_listings = recorded(synth.generate_listings)
generate_ratings = over_tables(synth.generate_ratings)
generate_deals = over_tables(synth.generate_deals)
generate_rooms = over_tables(synth.generate_rooms)
