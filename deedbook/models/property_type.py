"""Predict a sale's property type, to impute missing or invalid codes.

Features cover the address text, the tenure, the price relative to its outcode and year, and the
types recorded for the same property and postcode during the training period.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    concat,
    count,
    count_if,
    element_at,
    lit,
    ln,
    when,
    year,
)

from deedbook.functions.addresses import FLAT_LABELS
from deedbook.functions.dates import sale_date
from deedbook.models.logistic import feature_array, fit_classifier, with_probabilities
from deedbook.operators.skew import salted_join
from deedbook.schema import VALID_CODES
from deedbook.sources.scratch import materialise

_PROPERTY_TYPES = VALID_CODES["ptype"]
_NEIGHBOURHOOD_COLUMNS = ("property_key", "postcode")
_ROW_FEATURES = (
    "duration = 'L'",
    "old_new = 'Y'",
    "ppd_cat = 'B'",
    "saon <> ''",
    f"upper(saon) RLIKE '^({'|'.join(FLAT_LABELS)})'",
    "paon RLIKE '^[0-9]'",
    "paon RLIKE '^[^0-9]+[0-9]'",
)


def _with_type_shares(df: DataFrame, sales: DataFrame, area_col: str) -> DataFrame:
    """Append to `features` each type's share of the other training sales in the same area.

    This is leave-one-out target encoding: a row's own label is excluded to avoid target leakage.
    """
    type_counts = array(
        *(count_if(col("label") == n) for n in range(len(_PROPERTY_TYPES)))
    )
    area_counts = (
        sales.filter("label IS NOT NULL")
        .groupBy(area_col)
        .agg(count("*").alias("seen"), type_counts.alias("counts"))
    )
    shares = feature_array(
        f"(counts[{n}] - int(label <=> {n})) / (seen - int(label IS NOT NULL) + 0.5D)"
        for n in range(len(_PROPERTY_TYPES))
    )
    return (
        salted_join(df, area_counts, [area_col], "left", spread_by="seq", like=sales)
        .withColumn("features", concat("features", shares))
        .drop("seen", "counts")
    )


def _with_features(sales: DataFrame) -> DataFrame:
    market_keys = ["outcode", "sale_year"]
    price_levels = sales.groupBy(*market_keys).agg(avg("log_price").alias("level"))
    relative_price = feature_array(["tanh(log_price - level)"])
    df = salted_join(
        sales, price_levels, market_keys, "left", spread_by="seq"
    ).withColumn("features", concat("features", relative_price))
    for area_col in _NEIGHBOURHOOD_COLUMNS:
        df = _with_type_shares(df, sales, area_col)
    return df.select("seq", "known_ptype", "label", "features")


def classify_types(keyed_sales: DataFrame, learn_before: date) -> DataFrame:
    """Train on labelled sales before `learn_before` and predict the type of all other rows."""
    valid_ptype = when(col("ptype").isin(*_PROPERTY_TYPES), col("ptype"))
    label = when(
        sale_date() < learn_before,
        array_position(lit(list(_PROPERTY_TYPES)), valid_ptype) - 1,
    )
    sales = materialise(
        keyed_sales.select(
            "seq",
            *_NEIGHBOURHOOD_COLUMNS,
            "outcode",
            year(sale_date()).alias("sale_year"),
            ln("price").alias("log_price"),
            valid_ptype.alias("known_ptype"),
            label.alias("label"),
            feature_array(_ROW_FEATURES),
        )
    )
    features_df = materialise(_with_features(sales))
    unlabelled = features_df.filter("label IS NULL")
    if model := fit_classifier(features_df.filter("label IS NOT NULL"), col("label")):
        scored = with_probabilities(unlabelled, model)
    else:
        scored = unlabelled.limit(0).withColumn("probabilities", col("features"))
    confidence = array_max("probabilities")
    predicted_position = array_position("probabilities", confidence).cast("int")
    return scored.select(
        "seq",
        "known_ptype",
        element_at(lit(list(_PROPERTY_TYPES)), predicted_position).alias(
            "predicted_ptype"
        ),
        confidence.alias("confidence"),
    )
