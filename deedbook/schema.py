"""Field names and schemas. Every reader declares its schema; nothing is inferred."""

from collections.abc import Iterable

# The 16 fields of a sale, in extract column order.
SALE_FIELDS = (
    "tran_uid",
    "price",
    "date_tran",
    "postcode",
    "ptype",
    "old_new",
    "duration",
    "paon",
    "saon",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "ppd_cat",
    "record_stat",
)

# Fields that distinguish nearby properties: house number or name, flat, street and locality.
NAME_FIELDS = ("paon", "saon", "street", "locality")
# Natural key of a property. Only the outcode (first half of the postcode) is stable enough to use.
KEY_FIELDS = (*NAME_FIELDS, "outcode")
# Fallback key for a property whose postcode is unknown.
TOWN_ADDRESS_FIELDS = (*NAME_FIELDS, "town_city")
# Attributes that can change over time for the same property.
LOCATION_FIELDS = ("postcode", "town_city", "district", "county")

ADDRESS_FIELDS = ("postcode", *NAME_FIELDS, "town_city", "district", "county")
TRANSACTION_FIELDS = tuple(name for name in SALE_FIELDS if name not in ADDRESS_FIELDS)

# Allowed values for each coded field.
VALID_CODES = {
    "ptype": ("D", "S", "T", "F", "O"),
    "old_new": ("Y", "N"),
    "duration": ("F", "L", "U"),
    "ppd_cat": ("A", "B"),
    "record_stat": ("A", "C", "D"),
}


def field_type(name: str) -> str:
    """Return a sale field's SQL type. Dates stay strings because extracts contain invalid ones."""
    return "BIGINT" if name == "price" else "STRING"


def to_ddl(fields: Iterable[str]) -> str:
    """Return a DDL schema string for the given sale fields."""
    return ", ".join(f"{name} {field_type(name)}" for name in fields)


LINES_SCHEMA = "seq BIGINT, raw_line STRING"
MONTHLY_LINES_SCHEMA = "seq BIGINT, file_month DATE, raw_line STRING"
SALES_SCHEMA = f"seq BIGINT, {to_ddl(SALE_FIELDS)}"
PROPERTIES_SCHEMA = f"doc_id BIGINT, property_id STRING, {to_ddl(ADDRESS_FIELDS)}"
TRANSACTIONS_SCHEMA = f"doc_id BIGINT, property_id STRING, {to_ddl(TRANSACTION_FIELDS)}"
COUNTERS_SCHEMA = "outcode STRING, last_number BIGINT"
REVIEWS_SCHEMA = "review_id BIGINT, left_seq BIGINT, right_seq BIGINT, reviewed_on DATE, same_property BOOLEAN"
