"""Clean, key and filter sales. None of these transformations shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from deedbook.functions.addresses import normalized_key_fields
from deedbook.functions.dates import sale_date
from deedbook.functions.keys import extract_outcode, property_key
from deedbook.schema import NAME_FIELDS, SALE_FIELDS

# Commas are removed from these fields, but preserved in district and county names.
_COMMA_FREE_FIELDS = (*NAME_FIELDS, "town_city")


@dataclass(frozen=True)
class Region:
    """An exact-match filter on county, district or both. Matches all rows by default."""

    county: str | None = None
    district: str | None = None

    def names(self) -> dict[str, str]:
        filters = {"county": self.county, "district": self.district}
        return {column: name for column, name in filters.items() if name is not None}

    def holds_row(self) -> Column:
        condition = lit(True)
        for column, name in self.names().items():
            condition &= col(column) == name
        return condition


def _clean_column_expr(column: str) -> str:
    if column not in SALE_FIELDS or column == "price":
        return f"`{column}`"
    # Trimming is several times more expensive than checking both ends, and few values need it.
    has_quotes = f"""startswith({column}, '"') OR endswith({column}, '"')"""
    expr = f"""coalesce(IF({has_quotes}, btrim({column}, '"'), {column}), '')"""
    if column in _COMMA_FREE_FIELDS:
        expr = f"replace({expr}, ',', '')"
    return f"{expr} AS {column}"


def clean_sales(sales: DataFrame) -> DataFrame:
    """Replace null strings with '', strip surrounding quotes and remove commas from address names.

    Case, whitespace and Unicode form are preserved because existing IDs depend on them.
    """
    return sales.selectExpr(*map(_clean_column_expr, sales.columns))


def with_key(rows: DataFrame) -> DataFrame:
    """Add `outcode` and `property_key` to cleaned sales or stored properties."""
    outcode_df = rows.withColumn("outcode", extract_outcode("postcode"))
    return outcode_df.withColumn("property_key", property_key())


def with_standard_key(rows: DataFrame) -> DataFrame:
    """Normalise the key fields, then apply `with_key`."""
    return with_key(rows.withColumns(normalized_key_fields()))


def clean_and_key(sales: DataFrame) -> DataFrame:
    return with_key(clean_sales(sales))


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking pushdown of downstream filters that reference it.

    With plain `withColumn`, Spark would inline the expression into each pushed-down predicate. It
    cannot push a predicate through the generator that produces the column.
    """
    return df.withColumn(name, explode(array(value)))


def filter_valid_dates(sales: DataFrame) -> DataFrame:
    """Add `sale_date` and drop sales without a valid date."""
    return with_column_no_pushdown(sales, "sale_date", sale_date()).filter(
        "sale_date IS NOT NULL"
    )
