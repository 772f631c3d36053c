"""Sales volumes by area and period. Windows run over monthly aggregates, never individual sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from deedbook.functions.dates import to_month_index, truncate_to_month, from_month_index
from deedbook.functions.prices import total, to_decimal
from deedbook.operators.cleaning import filter_valid_dates
from deedbook.operators.grouping import first_row_per_group

_AREA_LEVELS = ("county", "district", "outcode")
# Output column and SQL predicate for each sale category counted in the rollup.
_SALES_MIX_CONDITIONS = {
    "new_build_sales": "old_new = 'Y'",
    "leasehold_sales": "duration = 'L'",
    "flat_sales": "ptype = 'F'",
}


def _aggregate_monthly_activity(sales: DataFrame) -> DataFrame:
    """Aggregate sale count, value and the rolling property count delta per district and month.

    A property contributes +1 in the month it is sold and -1 twelve months later, or at its next
    sale if that comes first, so a running sum counts it exactly once.
    """
    next_sale_month = lead("month").over(
        Window.partitionBy("district", "property_id").orderBy("month")
    )
    return (
        sales.groupBy(
            "district", "property_id", to_month_index("sale_date").alias("month")
        )
        .agg(count("*").alias("sales"), F.sum(to_decimal()).alias("value"))
        .withColumn("until", least(next_sale_month, col("month") + 12))
        .withColumn("counts", isnotnull("property_id").cast("int"))
        .selectExpr(
            "district",
            "stack(2, month, sales, value, counts, until, 0L, NULL, -counts)"
            " AS (month, sales, value, change)",
        )
        .groupBy("district", "month")
        .agg(
            *(F.sum(measure).alias(measure) for measure in ("sales", "value", "change"))
        )
    )


def compute_rolling_activity(sales: DataFrame) -> DataFrame:
    """Compute trailing 12-month metrics for every month from a district's first to last sale."""
    district_window = Window.partitionBy("district")
    monthly_activity = _aggregate_monthly_activity(sales).withColumns(
        {
            "next_month": lead("month").over(district_window.orderBy("month")),
            "last_month": F.max(when(col("sales") > 0, col("month"))).over(
                district_window
            ),
        }
    )
    dense_series = (
        monthly_activity.filter("month <= last_month")
        .selectExpr(
            "*", "explode(sequence(month, least(next_month - 1, last_month))) AS number"
        )
        .selectExpr(
            "district",
            "number",
            *(
                f"IF(number = month, {name}, 0) AS {name}"
                for name in ("sales", "value", "change")
            ),
        )
    )
    cumulative_window = district_window.orderBy("number").rowsBetween(
        Window.unboundedPreceding, 0
    )
    window_12m = cumulative_window.rowsBetween(-11, 0)
    sales_12m = F.sum("sales").over(window_12m)
    value_12m = F.sum("value").over(window_12m)
    return dense_series.select(
        "district",
        from_month_index(col("number")).alias("sale_month"),
        col("sales").alias("sale_count"),
        sales_12m.alias("sales_12m"),
        F.sum("change").over(cumulative_window).alias("properties_12m"),
        try_divide(value_12m.cast("double"), sales_12m).alias("mean_price_12m"),
    )


def rollup_by_area(sales: DataFrame) -> DataFrame:
    """Aggregate annual sales at country, county, district and outcode level.

    A property belongs to exactly one outcode, so even distinct counts are additive, and the
    higher levels are rolled up from the outcode aggregates instead of from individual sales.
    """
    outcode_totals = sales.groupBy("sale_year", *_AREA_LEVELS).agg(
        count("*").alias("sale_count"),
        count_distinct("property_id").alias("property_count"),
        total().alias("total_price"),
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in _SALES_MIX_CONDITIONS.items()
        ),
    )
    grouping_sets = [
        ["sale_year", *_AREA_LEVELS[:depth]] for depth in range(len(_AREA_LEVELS) + 1)
    ]
    rollup = outcode_totals.groupingSets(grouping_sets, "sale_year", *_AREA_LEVELS).agg(
        F.sum("sale_count").alias("sale_count"),
        F.sum("property_count").alias("property_count"),
        total("total_price").alias("total_price"),
        *(F.sum(name).alias(name) for name in _SALES_MIX_CONDITIONS),
    )
    level_candidates = [when(isnotnull(area), area) for area in reversed(_AREA_LEVELS)]
    area_level = coalesce(*level_candidates, lit("country")).alias("area_level")
    return rollup.select("sale_year", area_level, *rollup.columns[1:])


def compute_registration_delays(monthly_sales: DataFrame) -> DataFrame:
    """Compute registration lag and cumulative completeness per county, sale month and file."""
    additions = filter_valid_dates(monthly_sales.filter("record_stat = 'A'"))
    county_month_window = Window.partitionBy("county", "sale_month")
    return (
        first_row_per_group(additions, ["tran_uid"], "file_month", "seq")
        .groupBy(
            "county", truncate_to_month("sale_date").alias("sale_month"), "file_month"
        )
        .agg(count("*").alias("sale_count"))
        .select(
            "county",
            "sale_month",
            "file_month",
            (to_month_index("file_month") - to_month_index("sale_month")).alias(
                "lag_months"
            ),
            "sale_count",
            F.sum("sale_count")
            .over(county_month_window.orderBy("file_month"))
            .alias("known_so_far"),
        )
        .withColumn(
            "known_share",
            col("known_so_far") / F.sum("sale_count").over(county_month_window),
        )
    )
