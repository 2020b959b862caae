"""Declared schemas of the agency tables.

Every table is read with an explicit schema; nothing is inferred. Keys and
foreign keys are ``long``; dates are ``date``; timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Fields shared by the old and new images of a sales change.
DEAL_ROW = "id long, object_id long, sale_date date, realtor_id long, cost double"
# Fields of a listing that its change feed carries.
LISTING_ROW = (
    "id long, district_id long, type_id long, status boolean, cost double, "
    "square double, cost_per_m2 double"
)

LOOKUP = "id long, name string"

DDL: dict[str, str] = {
    "districts": LOOKUP,
    "property_types": LOOKUP,
    "materials": LOOKUP,
    "criteria": LOOKUP,
    "realtors": (
        "id long, s_name string, f_name string, t_name string, contacts string, "
        "passport string, base_salary decimal(19,2), late_arrivals long, overtime long"
    ),
    "listings": (
        "id long, district_id long, address string, floor long, rooms long, type_id long, "
        "status boolean, cost double, description string, material_id long, square double, "
        "list_date date, cost_per_m2 double"
    ),
    "ratings": "id long, object_id long, rate_date date, parameter_id long, rate double",
    "deals": DEAL_ROW,
    "rooms": "object_id long, room_type_id long, square double",
    "new_rooms": "seq long, object_id long, room_type_id long, square double",
    "badge_events": (
        "id long, realtor_id long, action_time timestamp_ntz, action_type int, "
        "recorded_at timestamp_ntz"
    ),
    "deal_changes": (
        f"seq long, op string, old struct<{DEAL_ROW}>, "
        f"new struct<{DEAL_ROW}>, ts timestamp_ntz, user string"
    ),
    "listing_changes": (
        f"seq long, op string, old struct<{LISTING_ROW}>, new struct<{LISTING_ROW}>, "
        "ts timestamp_ntz, user string"
    ),
}

# Tables derived by the jobs of this library.
DERIVED_DDL: dict[str, str] = {
    "realtors_salary": "realtor_id long, month short, year short, salary double",
    "bonuses": "realtor_id long, bonus double",
    "sales_log": (
        "seq long, event_date date, event_time string, operation string, user_name string"
    ),
    "price_history": (
        "seq long, object_id long, new_price double, date_changed timestamp_ntz"
    ),
}

# Submitted rooms are still to be judged, so they aren't among the agency's own tables.
AGENCY_TABLES: tuple[str, ...] = tuple(name for name in DDL if name != "new_rooms")


def schema_of(name: str) -> StructType:
    """The declared StructType of a table."""
    ddl = DDL.get(name) or DERIVED_DDL[name]
    return StructType.fromDDL(ddl)
