"""Expressions for sale dates and calendar months, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    make_date,
    month,
    rlike,
    substring,
    trunc,
    when,
    year,
)

_DATE_PREFIX_PATTERN = r"\A(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}"


def sale_date(text: Column | str = "date_tran") -> Column:
    """Parse the leading `yyyy-MM-dd`, returning null unless it is a valid date in 1900 to 2099.

    This range limits any calendar series to 200 years, 2,400 months or 73,049 days.
    """
    return when(
        rlike(text, lit(_DATE_PREFIX_PATTERN)), substring(text, 1, 10).try_cast("date")
    )


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def to_month_index(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0, for month arithmetic."""
    return year(date_col) * 12 + month(date_col) - 1


def from_month_index(month_index: Column) -> Column:
    """Convert an index from `to_month_index` to the first day of that month."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))
