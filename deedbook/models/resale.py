"""Predict which properties will be sold again within a few years."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, datediff, lit, struct, when

from deedbook.models.logistic import feature_array, fit_classifier, with_probabilities
from deedbook.operators.current import filter_sales_with_property_id
from deedbook.schema import VALID_CODES

INPUT_COLUMNS = ("property_id", "sale_date", "doc_id", "ptype", "duration", "old_new")

_FEATURES = (
    "ln(earlier_sales)",
    "earlier_sales = 1",
    "ln(1 + years_held)",
    "ln(1 + years_known)",
    *(f"least(years_held, {years})" for years in (1, 3, 6, 10, 15)),
    *(f"last.ptype = '{code}'" for code in VALID_CODES["ptype"]),
    "last.duration = 'L'",
    "last.old_new = 'Y'",
)


def build_property_snapshots(sales: DataFrame, year: int, horizon: int) -> DataFrame:
    """Build property features as of the start of `year`, labelled by resale in `horizon` years."""
    start = date(year, 1, 1)
    end = date(year + horizon, 1, 1)
    sale_date = col("sale_date")
    sale_struct = struct("sale_date", "doc_id", "ptype", "duration", "old_new")
    return (
        filter_sales_with_property_id(sales)
        .filter(sale_date < end)
        .groupBy("property_id")
        .agg(
            count_if(sale_date < start).alias("earlier_sales"),
            F.min(sale_date).alias("first_date"),
            F.max(when(sale_date < start, sale_struct)).alias("last"),
            bool_or(sale_date >= start).alias("was_resold"),
        )
        .filter("earlier_sales > 0")
        .withColumn("years_held", datediff(lit(start), "last.sale_date") / 365.25)
        .withColumn("years_known", datediff(lit(start), "first_date") / 365.25)
        .select(
            "property_id",
            "earlier_sales",
            col("last.sale_date").alias("last_date"),
            "was_resold",
            feature_array(_FEATURES),
        )
    )


def predict_resale_probabilities(
    sales: DataFrame, year: int, horizon: int = 5
) -> DataFrame:
    """Predict each property's probability of selling within `horizon` years of the start of `year`.

    The model is trained on snapshots from one horizon earlier, so its labels also predate `year`.
    Without training data every probability is 0.5. `sales` is read twice.
    """
    current_snapshots = build_property_snapshots(sales, year, horizon)
    if model := fit_classifier(
        build_property_snapshots(sales, year - horizon, horizon), col("was_resold")
    ):
        scored = with_probabilities(current_snapshots, model)
    else:
        scored = current_snapshots.withColumn("probabilities", lit([0.5, 0.5]))
    return scored.withColumn("resale_probability", col("probabilities")[1]).drop(
        "features", "probabilities"
    )
