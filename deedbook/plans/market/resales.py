"""Returns and holding periods between consecutive sales of the same property.

The optional `like` argument is a cheap-to-scan DataFrame with the same property ID skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    isnull,
    lit,
    product,
    struct,
    when,
)

from deedbook.operators.current import filter_sales_with_property_id
from deedbook.operators.ordering import OrderedGroups, group_and_sort


def _group_sales_by_property(
    sales: DataFrame, columns: tuple[str, ...], like: DataFrame | None
) -> OrderedGroups:
    projected = filter_sales_with_property_id(sales).select(
        "property_id", "sale_date", "doc_id", *columns
    )
    return group_and_sort(projected, ["property_id"], ["sale_date", "doc_id"], like)


def with_previous_sale(
    sales: DataFrame, *columns: str, like: DataFrame | None = None
) -> DataFrame:
    """Return only resales, with the prior sale's date and `columns` in a `previous` struct."""
    sale_struct = struct("sale_date", *columns)
    paired = (
        _group_sales_by_property(sales, columns, like)
        .previous("previous", sale_struct)
        .rows()
    )
    return paired.filter("previous IS NOT NULL")


def compute_resale_returns(
    sales: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Compute each resale's holding period and return, annualised if held for at least a year."""
    annual_factor = F.pow("price_factor", 365.25 / col("days_held"))
    return (
        with_previous_sale(sales, "tran_uid", "price", like=like)
        .selectExpr(
            "tran_uid",
            "property_id",
            "sale_date",
            "price",
            "previous.tran_uid AS previous_tran_uid",
            "previous.sale_date AS previous_date",
            "previous.price AS previous_price",
            "datediff(sale_date, previous.sale_date) AS days_held",
            "price / previous.price AS price_factor",
        )
        .withColumn("annual_factor", when(col("days_held") >= 365, annual_factor))
    )


def compute_holding_survival(sales: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of years held for each property type.

    A buyer who has not sold is censored at the latest sale date. `sales` is read several times.
    """
    censoring_date = lit(sales.agg(F.max("sale_date")).first()[0]).cast("date")
    holdings = (
        _group_sales_by_property(sales, ("ptype",), None)
        .following("resold_on", col("sale_date"))
        .rows()
    )
    days_held = datediff(coalesce("resold_on", censoring_date), "sale_date")
    event_counts = holdings.groupBy(
        "ptype", floor(days_held / 365).cast("int").alias("years_held")
    ).agg(
        count("resold_on").alias("resold"),
        count_if(isnull("resold_on")).alias("censored"),
    )
    type_window = Window.partitionBy("ptype")
    at_risk = F.sum(col("resold") + col("censored")).over(
        type_window.orderBy(desc("years_held"))
    )
    survival = product(1 - col("resold") / col("at_risk")).over(
        type_window.orderBy("years_held")
    )
    return event_counts.select(
        "ptype", "years_held", at_risk.alias("at_risk"), "resold", "censored"
    ).withColumn("still_held", survival)
