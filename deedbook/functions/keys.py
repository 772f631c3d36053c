"""Expressions for outcodes, property keys and property IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    left,
    length,
    lit,
    lpad,
    rlike,
    split,
    substring_index,
    when,
)

from deedbook.schema import KEY_FIELDS

MIN_OUTCODE_LENGTH = 2
_ID_SUFFIX_PATTERN = r"-[0-9]{1,18}\z"
_ID_DIGITS = 4


def extract_outcode(postcode: Column | str) -> Column:
    """Return the part of the postcode before the first space, or all of it if there is no space."""
    return substring_index(postcode, " ", 1)


def has_usable_outcode(min_length: int = MIN_OUTCODE_LENGTH) -> Column:
    """Check whether the `outcode` column is long enough to identify a postal district."""
    return length("outcode") >= min_length


def property_key() -> Column:
    """Concatenate the key fields with commas. They must be non-null, or positions would shift."""
    return concat_ws(",", *KEY_FIELDS)


def parse_key(key: Column | str = "property_key") -> dict[str, Column]:
    """Split a cleaned sale's property key back into its key fields.

    Cleaning removes commas from every field except the outcode, so any extra comma is part of it.
    """
    parts = split(key, ",", len(KEY_FIELDS))
    return {name: get(parts, index) for index, name in enumerate(KEY_FIELDS)}


def format_property_id(outcode: Column, number: Column) -> Column:
    """Format a zero-padded ID such as `B1-0007`. Numbers above 9999 are not truncated."""
    digits = number.cast("string")
    padded = when(number < 10**_ID_DIGITS, lpad(digits, _ID_DIGITS, "0")).otherwise(
        digits
    )
    return concat(outcode, lit("-"), padded)


def id_number(property_id: Column | str = "property_id") -> Column:
    """Extract the number after an ID's last hyphen, or null if it has no numeric suffix."""
    digits = substring_index(property_id, "-", -1)
    return when(rlike(property_id, lit(_ID_SUFFIX_PATTERN)), digits.cast("bigint"))


def extract_id_prefix(property_id: Column | str = "property_id") -> Column:
    """Extract the text before an ID's last hyphen, or null if it has no numeric suffix."""
    suffix_length = length(substring_index(property_id, "-", -1)) + 1
    prefix = left(property_id, length(property_id) - suffix_length)
    return when(rlike(property_id, lit(_ID_SUFFIX_PATTERN)), prefix)
