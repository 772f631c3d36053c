"""A valuation model stored as tables, so that it scales to one term per property.

Log price is modelled as a yearly level plus a property attribute effect plus a local effect. The
local effect is estimated hierarchically by district, outcode, postcode and the property's own
earlier sales. Each level is shrunk towards the coarser estimate according to its sample size.
Unseen locations and codes fall back to the coarser estimate.

No sales are dropped. Outliers far from their area's median, such as nominal prices or data entry
errors, are down-weighted instead.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, ln

from deedbook.operators.grouping import median_by
from deedbook.operators.skew import salted_join
from deedbook.sources.batches import TableSet
from deedbook.sources.scratch import materialise

PROPERTY_ATTRIBUTES = ("ptype", "duration", "old_new")
# Hierarchy levels from coarse to fine, with the coarser estimate's weight as a pseudo-count.
SHRINKAGE_BY_LEVEL = {
    "district": 5.0,
    "outcode": 3.0,
    "postcode": 3.0,
    "property_id": 0.7,
}
INPUT_COLUMNS = (
    "tran_uid",
    "sale_date",
    "sale_year",
    "price",
    *PROPERTY_ATTRIBUTES,
    *SHRINKAGE_BY_LEVEL,
)

# Lookback window in years for extrapolating the trend, and the cap on its annual log growth rate.
GROWTH_YEARS, MAX_YEARLY_GROWTH = 5, 0.2


def _with_year_level(sales: DataFrame, trend: list[list[float]]) -> DataFrame:
    """Add `level`, interpolated between known years and extrapolated from recent growth after."""
    years, levels = np.array(trend).T
    is_recent = years >= years[-1] - GROWTH_YEARS
    growth = (
        np.polyfit(years[is_recent], levels[is_recent], 1)[0]
        if is_recent.sum() > 1
        else 0.0
    )
    growth = float(np.clip(growth, -MAX_YEARLY_GROWTH, MAX_YEARLY_GROWTH))
    first_year = int(years[0])
    last_year = int(years[-1])
    levels_by_year = lit(
        np.interp(np.arange(first_year, last_year + 1), years, levels).tolist()
    )
    base_level = levels_by_year[
        expr(f"least(greatest(sale_year, {first_year}), {last_year}) - {first_year}")
    ]
    return sales.withColumn(
        "level", base_level + growth * expr(f"greatest(sale_year - {last_year}, 0)")
    )


def _with_cauchy_weights(deviations: DataFrame) -> DataFrame:
    """Add a Cauchy `weight` based on each sale's distance from its area's median deviation."""
    area_keys = ["district", "outcode"]
    area_medians = materialise(median_by(deviations, area_keys, "deviation", "usual"))
    joined = salted_join(deviations, area_medians, area_keys, spread_by="tran_uid")
    return joined.withColumn("weight", expr("1 / (1 + pow(deviation - usual, 2))"))


def fit_price_model(model: TableSet, sales: DataFrame) -> None:
    """Fit on non-empty `sales` with location columns and commit the model tables in one batch."""
    medians = median_by(sales, ["sale_year"], "price", "median")
    trend = sorted(map(list, medians.select("sale_year", ln("median")).collect()))
    deviation = ln("price") - col("level")
    deviations = _with_year_level(sales, trend).withColumn("deviation", deviation)
    deviations = materialise(_with_cauchy_weights(deviations))
    batch = model.begin("fit")
    batch.notes["trend"] = trend
    attribute_effect = expr(
        "sum(weight * deviation) / (sum(weight) + 1) AS kind_effect"
    )
    batch.replace(
        "kind", deviations.groupBy(*PROPERTY_ATTRIBUTES).agg(attribute_effect)
    )

    property_residuals = materialise(
        salted_join(
            deviations, batch.written("kind"), PROPERTY_ATTRIBUTES, spread_by="tran_uid"
        )
        .groupBy(*SHRINKAGE_BY_LEVEL)
        .agg(
            F.sum("weight").alias("sales"),
            expr("sum(weight * (deviation - kind_effect)) AS excess"),
        )
    )
    for location_col in SHRINKAGE_BY_LEVEL:
        grouped = property_residuals.filter(col(location_col) != "").groupBy(
            location_col
        )
        batch.replace(
            location_col,
            grouped.agg(*(F.sum(name).alias(name) for name in ("sales", "excess"))),
        )
    batch.commit()


def predict_prices(model: TableSet, sales: DataFrame) -> DataFrame:
    """Add `predicted_price` from a saved model, without using the `price` column of `sales`."""
    trend = model.last_commit().notes["trend"]
    df = _with_year_level(sales, trend).withColumn("local", lit(0.0))
    df = salted_join(
        df, model.read("kind"), PROPERTY_ATTRIBUTES, "left", spread_by="tran_uid"
    )
    for location_col, prior_weight in SHRINKAGE_BY_LEVEL.items():
        local_effect = (col("excess") + prior_weight * col("local")) / (
            col("sales") + prior_weight
        )
        df = (
            salted_join(
                df,
                model.read(location_col),
                [location_col],
                "left",
                spread_by="tran_uid",
                like=sales,
            )
            .withColumn("local", coalesce(local_effect, "local"))
            .drop("sales", "excess")
        )
    prediction_expr = "exp(level + nvl(kind_effect, 0) + local) AS predicted_price"
    return df.selectExpr(*sales.columns, prediction_expr)
