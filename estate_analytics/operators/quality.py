"""Schema constraint checks: keys, foreign keys, value checks and length limits.

Parquet enforces none of the agency schema's constraints, so this job reports
the rows that break them, one row per (table, rule, key) with the number of
offending rows.  Foreign keys are checked on the distinct child values first
(a partial aggregate, so a heavily referenced parent costs one row); only the
dangling values are then matched back to the child rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.operators.joins import BROADCAST_MAX_ROWS
from estate_analytics.operators.lineage import materialize
from estate_analytics.sources.sinks import write_table
from estate_analytics.sources.tables import Tables

KEYED_TABLES = (
    "districts", "property_types", "materials", "criteria",
    "realtors", "listings", "ratings", "deals",
)
# (child table, column, parent table)
FOREIGN_KEYS = (
    ("listings", "district_id", "districts"),
    ("listings", "type_id", "property_types"),
    ("listings", "material_id", "materials"),
    ("ratings", "object_id", "listings"),
    ("ratings", "parameter_id", "criteria"),
    ("deals", "object_id", "listings"),
    ("deals", "realtor_id", "realtors"),
    ("rooms", "object_id", "listings"),
)
# Declared character limits: (table, column, max characters).
LENGTH_LIMITS = (
    ("listings", "address", 64),
    ("districts", "name", 32),
    ("property_types", "name", 32),
    ("materials", "name", 32),
    ("criteria", "name", 32),
    ("realtors", "s_name", 32),
    ("realtors", "f_name", 32),
    ("realtors", "t_name", 32),
    ("realtors", "contacts", 24),
)
ROOM_TYPES = (1, 4)


def dangling_references(t: Tables) -> DataFrame:
    """(parent, value): every non-NULL referenced value that its parent table lacks.

    The distinct referenced values of all foreign keys are checked against
    their parents in one job, and the (small) result is checkpointed so that
    every child table can be matched against it without recomputing it.
    """
    refs = None
    for child, column, parent in FOREIGN_KEYS:
        values = t.table(child).select(
            F.lit(parent).alias("parent"), F.col(column).alias("value")
        ).filter(F.col("value").isNotNull())
        refs = values if refs is None else refs.unionByName(values)
    parents = None
    for parent in dict.fromkeys(p for _, _, p in FOREIGN_KEYS):
        ids = t.table(parent).select(F.lit(parent).alias("parent"), F.col("id").alias("value"))
        parents = ids if parents is None else parents.unionByName(ids)
    missing = refs.distinct().join(parents.distinct(), ["parent", "value"], "left_anti")
    return materialize(missing)


def value_rules(table: str) -> list[tuple[str, F.Column]]:
    """(name, condition that breaks it) of each length limit and value check of a table."""
    rules = [
        (f"length:{column}", F.char_length(column) > limit)
        for tb, column, limit in LENGTH_LIMITS
        if tb == table
    ]
    if table == "rooms":
        lo, hi = ROOM_TYPES
        rules += [
            ("check:room_type_id", ~F.col("room_type_id").between(lo, hi)),
            ("check:square", F.col("square") <= 0),
        ]
    return rules


def constraint_violations(t: Tables) -> DataFrame:
    """(table_name, rule, row_key, n_rows) for every broken key, reference, check or limit.

    Each table is read once: a row names the rules that it breaks, and its key,
    which is broken if it comes up twice.
    """
    missing = dangling_references(t)
    small = missing.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    out = None
    for table in (*KEYED_TABLES, "rooms"):
        rows, rules = t.table(table), value_rules(table)
        for child, column, parent in FOREIGN_KEYS:
            if child == table:
                absent = missing.filter(F.col("parent") == parent).select(
                    F.col("value").alias(column), F.lit(True).alias(f"_no_{column}")
                )
                rows = rows.join(F.broadcast(absent) if small else absent, column, "left")
                rules.append((f"foreign_key:{column}", F.col(f"_no_{column}")))
        if table != "rooms":
            rules.append(("primary_key", F.lit(True)))
        broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
        found = (
            rows.select(F.explode(broken).alias("rule"), F.col("object_id" if table == "rooms" else "id").alias("key"))
            .groupBy("rule", "key").agg(F.count(F.lit(1)).alias("n_rows"))
            .filter((F.col("rule") != "primary_key") | (F.col("n_rows") > 1))
            .select(F.lit(table).alias("table_name"), "rule", F.col("key").cast("string").alias("row_key"), "n_rows")
        )
        out = found if out is None else out.unionByName(found)
    return out


def _fk_sql(child: str, column: str, parent: str) -> str:
    key = "CAST(object_id AS VARCHAR)" if child == "rooms" else "CAST(id AS VARCHAR)"
    return (
        f"SELECT '{child}' AS table_name, 'foreign_key:{column}' AS rule, {key} AS row_key "
        f"FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})"
    )


CONSTRAINT_VIOLATIONS_SQL = (
    "WITH o AS (\n"
    + "\nUNION ALL\n".join(
        [_fk_sql(*fk) for fk in FOREIGN_KEYS]
        + [
            "SELECT 'rooms', 'check:room_type_id', CAST(object_id AS VARCHAR) FROM rooms "
            "WHERE room_type_id NOT BETWEEN 1 AND 4",
            "SELECT 'rooms', 'check:square', CAST(object_id AS VARCHAR) FROM rooms WHERE square <= 0",
        ]
        + [
            f"SELECT '{tb}', 'length:{c}', CAST(id AS VARCHAR) FROM {tb} WHERE length({c}) > {n}"
            for tb, c, n in LENGTH_LIMITS
        ]
    )
    + ")\nSELECT table_name, rule, row_key, count(*) AS n_rows FROM o GROUP BY 1, 2, 3\n"
    + "".join(
        f"UNION ALL SELECT '{tb}', 'primary_key', CAST(id AS VARCHAR), count(*) FROM {tb} "
        f"GROUP BY id HAVING count(*) > 1\n"
        for tb in KEYED_TABLES
    )
)


def constraint_violations_to(t: Tables, path: str) -> DataFrame:
    """Write the violation table to ``path``."""
    write_table(constraint_violations(t), path)
    return t.spark.read.parquet(path)
