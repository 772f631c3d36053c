"""Model entry points over a folder of input tables. Predictions are made on a held-out period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deedbook.models import (
    address_match,
    forecast,
    pricing,
    property_type,
    resale,
    segments,
)
from deedbook.models.entities import resolve_entities
from deedbook.operators.current import live_sales
from deedbook.plans.inputs import recorded_sales, read_stored_sales
from deedbook.sources.batches import TableSet
from deedbook.sources.scratch import materialise
from deedbook.sources.tables import read_table


def price_valuation_model(
    spark: SparkSession, folder: str, output: str | None = None, year: int = 2022
) -> DataFrame:
    """Fit and save a valuation model on sales before `year`, then predict prices for later sales."""
    sales = materialise(read_stored_sales(spark, folder).select(*pricing.INPUT_COLUMNS))
    is_training = col("sale_year") < year
    if sales.filter(is_training).isEmpty():
        predictions = sales.limit(0).withColumn(
            "predicted_price", lit(None).cast("double")
        )
    else:
        model = TableSet.at(spark, output, "price-model")
        pricing.fit_price_model(model, sales.filter(is_training))
        predictions = pricing.predict_prices(model, sales.filter(~is_training))
    return predictions.select(
        "tran_uid", "property_id", "sale_date", "price", "predicted_price"
    )


def property_type_classifier(
    spark: SparkSession, folder: str, learn_before: date = date(2020, 1, 1)
) -> DataFrame:
    """Predict the property type of every sale that is recent, undated or without a valid code."""
    return property_type.classify_types(recorded_sales(spark, folder), learn_before)


def address_match_model(
    spark: SparkSession, folder: str, learn_before: date = date(2023, 5, 1)
) -> DataFrame:
    """Predict the address match probability for recent and unlabelled reviews."""
    reviews = read_table(spark, folder, "reviewed_pairs")
    return address_match.score_reviews(
        reviews, recorded_sales(spark, folder), learn_before
    )


def resolve_property_entities(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    learn_before: date = date(2023, 5, 1),
) -> DataFrame:
    """Write the sale-to-dwelling mapping, tolerating typos, missing fields and postcode changes."""
    reviews = read_table(spark, folder, "reviewed_pairs").filter(
        col("reviewed_on") < learn_before
    )
    tables = TableSet.at(spark, output, "entities")
    tables.save(
        "resolve", entities=resolve_entities(recorded_sales(spark, folder), reviews)
    )
    return tables.read("entities")


def outcode_market_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster outcodes into five market segments by price level and housing mix."""
    return segments.segment_outcodes(read_stored_sales(spark, folder))


def district_volume_forecast(
    spark: SparkSession, folder: str, year: int = 2022
) -> DataFrame:
    """Forecast each district's monthly sales in `year`, alongside the actual counts."""
    return forecast.forecast_volumes(read_stored_sales(spark, folder), year)


def resale_propensity(spark: SparkSession, folder: str, year: int = 2018) -> DataFrame:
    """Return each property's five-year resale probability from `year`, with the actual outcome."""
    sales = live_sales(read_table(spark, folder, "stored_transactions"))
    return resale.predict_resale_probabilities(
        materialise(sales.select(*resale.INPUT_COLUMNS)), year
    )
