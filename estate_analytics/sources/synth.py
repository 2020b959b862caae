"""Reproducible synthetic agency data, generated in parallel.

Every value is drawn from ``xxhash64(id, seed, field)``, a function of the
row's id alone, so the rows do not depend on how the work is partitioned and
a lost task recomputes exactly what it lost.  Choices "one of the ids in a
table" index a dense numbering of that table's ids: lookups are broadcast
(fixed size), larger tables are numbered with a distributed row number and
joined on the drawn index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.operators.joins import BROADCAST_MAX_ROWS
from estate_analytics.operators.ordering import global_row_number
from estate_analytics.sources.sinks import write_table
from estate_analytics.sources.tables import Tables

# Street names for generated addresses; a district's street is fixed by its id.
STREETS = [
    "ул. Лесная", "ул. Садовая", "ул. Школьная", "ул. Речная", "ул. Полевая",
    "ул. Заводская", "ул. Луговая", "ул. Береговая", "ул. Сиреневая", "ул. Кленовая",
    "ул. Вишнёвая", "ул. Озёрная", "ул. Звёздная", "ул. Солнечная",
]
# Words for generated descriptions: '<adjective> <noun>'.
ADJECTIVES = ["тихий", "светлый", "уютный", "просторный", "старый", "новый"]
NOUNS = ["балкон", "холл", "камин", "чердак", "забор", "сквер у дома"]

FIRST_YEAR, LAST_YEAR = 2010, 2022


def draw(seed: int, field: str, modulus: int, id_col: str = "id") -> Column:
    """A reproducible integer in [0, modulus) for each row's id."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed), F.lit(field)), F.lit(modulus))


def _between(seed: int, field: str, lo: int, hi: int, id_col: str = "id") -> Column:
    return (F.lit(lo) + draw(seed, field, hi - lo + 1, id_col)).cast("long")


def _date(seed: int, field: str, id_col: str = "id") -> Column:
    return F.make_date(
        _between(seed, f"{field}.y", FIRST_YEAR, LAST_YEAR, id_col).cast("int"),
        _between(seed, f"{field}.m", 1, 12, id_col).cast("int"),
        _between(seed, f"{field}.d", 1, 28, id_col).cast("int"),
    )


def _pick(words: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (index + 1).cast("int"))


def _indexed_ids(ids: DataFrame, name: str, lookup: bool = False) -> tuple[DataFrame, int]:
    """(idx, <name>) with idx = 0..k-1 over the distinct non-NULL ids, and k.

    A fixed-size lookup is numbered with a plain window; any other table with
    the distributed global row number.
    """
    distinct = ids.select(F.col("id").alias(name)).filter(F.col(name).isNotNull()).distinct()
    if lookup:
        numbered = distinct.select(
            name, F.row_number().over(Window.orderBy(name)).alias("idx")
        )
    else:
        numbered = global_row_number(distinct, [F.col(name).asc()], name="idx")
    numbered = numbered.select((F.col("idx") - 1).alias("idx"), name)
    return numbered, numbered.count()


def _attach(
    rows: DataFrame, seed: int, ids: DataFrame, name: str, field: str, lookup: bool = False
) -> DataFrame:
    """Add column ``name``: one of ``ids`` chosen by the draw ``field`` on the row's id."""
    numbered, k = _indexed_ids(ids, name, lookup)
    if k == 0:
        raise ValueError(f"cannot draw {name}: the table has no ids")
    chosen = rows.withColumn("idx", draw(seed, field, k))
    # k rows were just counted, which proves the size of the numbered ids.
    side = F.broadcast(numbered) if lookup or k <= BROADCAST_MAX_ROWS else numbered
    return chosen.join(side, "idx").drop("idx")


def generate_listings(t: Tables, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    """n listings over the given districts, property types and materials."""
    spark: SparkSession = t.spark
    rows = spark.range(1, n + 1)
    rows = _attach(rows, seed, t.districts, "district_id", "listing.district", lookup=True)
    rows = _attach(rows, seed, t.property_types, "type_id", "listing.type", lookup=True)
    rows = _attach(rows, seed, t.materials, "material_id", "listing.material", lookup=True)
    rooms = _between(seed, "rooms", 1, 4)
    square = _between(seed, "square", 10, 120).cast("double")
    # The cost is cut to whole roubles, so noise from 1,001 keeps it at least 1,000 above the formula.
    noise = _between(seed, "noise", 1_001, 100_000)
    formula = (rooms * 2 + 6) * F.lit(1_000_000.0) * (F.col("type_id") / 10 + 1) * square / 65
    address = F.concat(
        _pick(STREETS, F.pmod(F.col("district_id"), F.lit(len(STREETS)))),
        F.lit(", дом "), _between(seed, "house", 1, 16).cast("string"),
        F.lit(", кв "), _between(seed, "flat", 1, 25).cast("string"),
    )
    description = F.concat(
        _pick(ADJECTIVES, draw(seed, "adjective", len(ADJECTIVES))), F.lit(" "),
        _pick(NOUNS, draw(seed, "noun", len(NOUNS))),
    )
    return rows.select(
        "id", "district_id", address.alias("address"),
        _between(seed, "floor", 1, 10).alias("floor"), rooms.alias("rooms"), "type_id",
        (draw(seed, "status", 2) == 1).alias("status"),
        F.floor(formula + noise).cast("double").alias("cost"),
        description.alias("description"), "material_id", square.alias("square"),
        _date(seed, "list_date").alias("list_date"),
    )


def generate_listings_to(t: Tables, path: str, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    """Write the generated listings table to ``path``."""
    write_table(generate_listings(t, n, seed), path)
    return t.spark.read.parquet(path)


def _per_listing(t: Tables, factor: int) -> DataFrame:
    """Row ids 1..factor·n, n the number of distinct non-NULL listing ids."""
    n = t.listings.filter(F.col("id").isNotNull()).select("id").distinct().count()
    return t.spark.range(1, factor * n + 1)


def generate_ratings(t: Tables, seed: int = 42) -> DataFrame:
    """Five ratings per listing: 0..10 on random listings and criteria."""
    rows = _per_listing(t, 5)
    rows = _attach(rows, seed, t.listings, "object_id", "rating.object")
    rows = _attach(rows, seed, t.criteria, "parameter_id", "rating.criterion", lookup=True)
    return rows.select(
        "id", "object_id", _date(seed, "rate_date").alias("rate_date"), "parameter_id",
        _between(seed, "rate", 0, 10).cast("double").alias("rate"),
    )


def generate_deals(t: Tables, seed: int = 42) -> DataFrame:
    """Three sales per listing on random listings by random realtors."""
    rows = _per_listing(t, 3)
    rows = _attach(rows, seed, t.listings, "object_id", "deal.object")
    rows = _attach(rows, seed, t.realtors, "realtor_id", "deal.realtor")
    return rows.select(
        "id", "object_id", _date(seed, "sale_date").alias("sale_date"), "realtor_id",
        ((_between(seed, "cost", 4000, 49999)) * 1000).cast("double").alias("cost"),
    )


def generate_rooms(t: Tables, seed: int = 42) -> DataFrame:
    """One to eight rooms of 5..25 m² for every listing, unrelated to its own area."""
    ids = t.listings.select(F.col("id").alias("object_id")).filter(
        F.col("object_id").isNotNull()
    ).distinct()
    k = _between(seed, "room_count", 1, 8, "object_id")
    rooms = ids.select("object_id", F.explode(F.sequence(F.lit(1), k.cast("int"))).alias("n"))
    room_key = F.col("object_id") * 16 + F.col("n")
    return rooms.withColumn("_key", room_key).select(
        "object_id",
        _between(seed, "room_type", 1, 4, "_key").alias("room_type_id"),
        _between(seed, "room_square", 5, 25, "_key").cast("double").alias("square"),
    )
