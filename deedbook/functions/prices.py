"""Expressions for parsing and aggregating prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error, when

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]{1,18} *\z"


def parse_price(text: Column) -> Column:
    """Parse a price, returning null unless the text is an integer of up to 18 digits."""
    return when(text.rlike(_INTEGER_PATTERN), text.cast("bigint"))


def to_decimal(price: Column | str = "price") -> Column:
    """Cast a price to decimal so that sums stay exact well beyond the 64-bit range."""
    return (col(price) if isinstance(price, str) else price).cast("decimal(28,0)")


def to_bigint(amount: Column) -> Column:
    """Cast a decimal amount to BIGINT, raising on overflow regardless of ANSI mode."""
    overflow_error = raise_error("a price total does not fit 64 bits")
    return when(amount.isNotNull(), coalesce(amount.try_cast("bigint"), overflow_error))


def total(price: Column | str = "price") -> Column:
    """Aggregate prices to their exact sum, or 0 if there are none."""
    return coalesce(to_bigint(F.sum(to_decimal(price))), lit(0))
