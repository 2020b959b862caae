"""Table maintenance on immutable Parquet: appends with new ids, conditional
updates and deletes that also emit change rows, schema evolution and the
mapping of the older schema's names.

Every operation returns a new snapshot (and, where it changes rows, the
change-feed rows describing it); nothing is modified in place.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.exprs import ratio
from estate_analytics.operators.changes import DEAL_FIELDS, distinct_changes
from estate_analytics.operators.ordering import global_row_number
from estate_analytics.sources.schemas import LISTING_ROW, schema_of
from estate_analytics.sources.sinks import append_table, write_table
from estate_analytics.sources.tables import Tables

LISTING_FEED_COLUMNS = [f.split()[0] for f in LISTING_ROW.split(", ")]


def append_rows(
    table: DataFrame,
    rows: DataFrame,
    defaults: Mapping[str, Any] | None = None,
    id_col: str | None = None,
    order_by: list[Column] | None = None,
) -> DataFrame:
    """The table with ``rows`` appended.

    Columns the rows lack take their value from ``defaults`` or become NULL.
    With ``id_col``, the new rows are numbered after the table's highest id in
    the order ``order_by`` (a total order), whatever ids they carried.
    """
    defaults = defaults or {}
    schema = table.schema
    filled = rows.select(
        *[
            F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns
            else F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name)
            for f in schema.fields
            if f.name != id_col or f.name in rows.columns
        ]
    )
    if id_col is not None:
        top = table.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
        base = filled.drop(id_col) if id_col in filled.columns else filled
        ranked = global_row_number(base, order_by or [F.col(c).asc() for c in base.columns], "_n")
        filled = ranked.withColumn(id_col, (top + F.col("_n")).cast(schema[id_col].dataType)).drop("_n")
    return table.unionByName(filled.select(*table.columns))


def append_with_new_ids(t: Tables) -> DataFrame:
    """Sales inserted by the feed, numbered after the highest existing deal id.

    id = max(deals.id) + the change's rank by seq among the INSERTs; the
    feed's own new.id is ignored.  The rank is a distributed global row
    number, not a single-task window.
    """
    inserts = distinct_changes(t.deal_changes).filter(F.col("op") == "INSERT").select(
        "seq", *[F.col(f"new.{c}").alias(c) for c in DEAL_FIELDS if c != "id"]
    )
    top = t.deals.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    ranked = global_row_number(inserts, [F.col("seq").asc()], name="rank")
    return ranked.select(
        (top + F.col("rank")).alias("id"), "seq", "object_id", "sale_date", "realtor_id", "cost"
    )


APPEND_WITH_NEW_IDS_SQL = """
WITH c AS (SELECT DISTINCT * FROM deal_changes WHERE op = 'INSERT')
SELECT (SELECT max(id) FROM deals) + row_number() OVER (ORDER BY seq) AS id, seq,
       new.object_id AS object_id, new.sale_date AS sale_date, new.realtor_id AS realtor_id,
       new.cost AS cost
FROM c
"""


def append_with_new_ids_to(t: Tables, deals_path: str) -> DataFrame:
    """Append the newly numbered sales to the sales table at ``deals_path``."""
    rows = append_with_new_ids(t)
    append_table(rows.select(*DEAL_FIELDS), deals_path)
    return rows


def update_where(
    table: DataFrame, cond: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Set columns where ``cond`` is TRUE; every right-hand side sees the old row."""
    hit = F.coalesce(cond, F.lit(False))
    return table.select(
        *[
            F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in table.columns
        ]
    )


def update_changes(
    table: DataFrame, cond: Column, assignments: Mapping[str, Column], image_columns: list[str],
    start_seq: Any = 0, user: str | None = None,
) -> DataFrame:
    """UPDATE change rows (old and new images) for the rows ``update_where`` changes."""
    hit = table.filter(F.coalesce(cond, F.lit(False)))
    old = F.struct(*[F.col(c) for c in image_columns])
    new = F.struct(*[(assignments[c] if c in assignments else F.col(c)).alias(c) for c in image_columns])
    rows = hit.select("id", old.alias("old"), new.alias("new"))
    ranked = global_row_number(rows, [F.col("id").asc()], name="_n")
    return ranked.select(
        (F.lit(start_seq) + F.col("_n")).alias("seq"),
        F.lit("UPDATE").alias("op"), "old", "new",
        F.localtimestamp().alias("ts"),
        (F.lit(user) if user is not None else F.expr("current_user()")).alias("user"),
    )


def _recost_assignments() -> dict[str, Column]:
    return {
        "cost": F.col("square") * F.col("cost_per_m2"),
        "cost_per_m2": ratio("cost", "square"),
    }


# The condition and assignments of the listings update: old listings get
# their price and price per m² recomputed from each other.
UPDATE_BEFORE = "2015-01-01"


def update_where_listings(t: Tables) -> DataFrame:
    """Listings with cost and cost_per_m2 recomputed from the old row where listed before 2015."""
    cond = F.col("list_date") < F.lit(UPDATE_BEFORE).cast("date")
    return update_where(t.listings, cond, _recost_assignments())


UPDATE_WHERE_LISTINGS_SQL = """
SELECT id, district_id, address, floor, rooms, type_id, status,
  CASE WHEN list_date < DATE '2015-01-01' THEN square * cost_per_m2 ELSE cost END AS cost,
  description, material_id, square, list_date,
  CASE WHEN list_date < DATE '2015-01-01' THEN cost / NULLIF(square, 0) ELSE cost_per_m2 END
    AS cost_per_m2
FROM listings
"""


def update_where_listings_changes(t: Tables) -> DataFrame:
    """The UPDATE change rows of update_where_listings, numbered after the feed's last seq."""
    cond = F.col("list_date") < F.lit(UPDATE_BEFORE).cast("date")
    last = t.listing_changes.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    return update_changes(t.listings, cond, _recost_assignments(), LISTING_FEED_COLUMNS, last)


def update_where_listings_to(t: Tables, out_dir: str) -> DataFrame:
    """Write the updated ``listings`` and one UPDATE row for each changed one to ``changes``."""
    write_table(update_where_listings(t), f"{out_dir}/listings")
    write_table(update_where_listings_changes(t), f"{out_dir}/changes")
    return t.spark.read.schema(schema_of("listings")).parquet(f"{out_dir}/listings")


def delete_where(table: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """(kept rows, deleted rows): rows where ``cond`` is TRUE are deleted, NULL keeps the row."""
    hit = F.coalesce(cond, F.lit(False))
    return table.filter(~hit), table.filter(hit)


DELETE_BELOW = 5_000_000


def delete_where_deals(t: Tables) -> DataFrame:
    """Deals kept after deleting sales priced below 5,000,000 (copies kept as they are)."""
    kept, _ = delete_where(t.deals, F.col("cost") < DELETE_BELOW)
    return kept


DELETE_WHERE_DEALS_SQL = "SELECT * FROM deals WHERE cost IS NULL OR NOT (cost < 5000000)"


def delete_where_deals_changes(t: Tables) -> DataFrame:
    """One DELETE change row per deleted sale, numbered after the sales feed's last seq."""
    _, gone = delete_where(t.deals, F.col("cost") < DELETE_BELOW)
    last = t.deal_changes.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    rows = gone.dropDuplicates().select("id", F.struct(*DEAL_FIELDS).alias("old"))
    ranked = global_row_number(rows, [F.col("id").asc(), F.col("old").asc()], name="_n")
    return ranked.select(
        (F.lit(last) + F.col("_n")).alias("seq"), F.lit("DELETE").alias("op"), "old",
        F.lit(None).cast(rows.schema["old"].dataType).alias("new"),
        F.localtimestamp().alias("ts"), F.expr("current_user()").alias("user"),
    )


def delete_where_deals_to(t: Tables, out_dir: str) -> DataFrame:
    """Write the sales that stay to ``deals`` and one DELETE row for each deleted one to ``changes``."""
    write_table(delete_where_deals(t), f"{out_dir}/deals")
    write_table(delete_where_deals_changes(t), f"{out_dir}/changes")
    return t.spark.read.schema(schema_of("deals")).parquet(f"{out_dir}/deals")


def add_columns(table: DataFrame, defaults: Mapping[str, tuple[Any, str]]) -> DataFrame:
    """Add columns with a default value and type: {name: (default, spark type)}."""
    return table.select(
        *table.columns, *[F.lit(v).cast(tp).alias(c) for c, (v, tp) in defaults.items()]
    )


def retype(table: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Widen (cast) existing columns to new types, keeping column order."""
    return table.select(*[F.col(c).cast(types[c]).alias(c) if c in types else c for c in table.columns])


def evolve_schema(
    table: DataFrame,
    add: Mapping[str, tuple[Any, str]] | None = None,
    widen: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add columns with defaults ({name: (default, type)}) and widen existing ones ({name: type})."""
    out = retype(table, widen or {})
    return add_columns(out, add or {})


# Columns later processes need on realtors, with their defaults.
REALTOR_ADDED_COLUMNS = {
    "passport": (None, "string"),
    "late_arrivals": (0, "long"),
    "overtime": (0, "long"),
    "base_salary": (0, "decimal(19,2)"),
}


def add_columns_with_defaults(realtors: DataFrame) -> DataFrame:
    """Widen a realtors table holding only names and contacts with the later columns."""
    return add_columns(realtors, REALTOR_ADDED_COLUMNS)


# Older schema: each table's name and its renamed columns in the canonical schema.
LEGACY_TABLES = {
    "types": ("property_types", {"type_id": "id"}),
    "districts": ("districts", {"district_id": "id"}),
    "bm": ("materials", {"bm_id": "id"}),
    "ec": ("criteria", {"ec_id": "id"}),
    "reo": ("listings", {
        "reo_id": "id", "rooms_count": "rooms", "object_desc": "description",
        "bm_id": "material_id", "date": "list_date",
    }),
    "eva": ("ratings", {
        "eva_id": "id", "reo_id": "object_id", "date": "rate_date", "ec_id": "parameter_id",
        "score": "rate",
    }),
    "realtors": ("realtors", {"realtor_id": "id", "phone_num": "contacts"}),
    "sales": ("deals", {"sale_id": "id", "reo_id": "object_id", "date": "sale_date"}),
}


def conform_legacy(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Tables delivered under the older schema's names, renamed to the canonical schema.

    Values are unchanged (names are not re-cased or trimmed); columns the
    older schema lacks (cost_per_m2, passport, attendance and salary columns)
    are added as NULL, cast to their declared types.
    """
    out = {}
    for legacy_name, df in tables.items():
        canonical, renames = LEGACY_TABLES[legacy_name]
        renamed = df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})
        declared = schema_of(canonical)
        out[canonical] = renamed.select(
            *[
                F.col(f.name).cast(f.dataType).alias(f.name) if f.name in renamed.columns
                else F.lit(None).cast(f.dataType).alias(f.name)
                for f in declared.fields
            ]
        )
    return out


def conform_legacy_listings(reo: DataFrame, bm: DataFrame | None = None) -> DataFrame:
    """The canonical listings built from the older schema's ``reo`` rows."""
    given = {"reo": reo} if bm is None else {"reo": reo, "bm": bm}
    return conform_legacy(given)["listings"]
