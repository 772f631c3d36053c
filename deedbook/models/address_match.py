"""Classify whether two addresses refer to the same property, using reviewed pairs as labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, substring_index

from deedbook.functions.keys import extract_outcode
from deedbook.models.logistic import feature_array, fit_classifier, with_probabilities
from deedbook.operators.skew import salted_join
from deedbook.plans.quality.mending import normalise_spelling
from deedbook.schema import NAME_FIELDS
from deedbook.sources.scratch import materialise

_COMPARED_FIELDS = (*NAME_FIELDS, "town_city", "outcode", "incode", "ptype")


def _comparison_features() -> list[str]:
    """Return SQL expressions for symmetric features comparing addresses `a` and `b`."""
    features = ["levenshtein(a.street, b.street, 2) > 0"]
    for name in _COMPARED_FIELDS:
        a, b = f"a.{name}", f"b.{name}"
        features += [
            f"{a} <> {b} AND {a} <> '' AND {b} <> ''",
            f"({a} = '') <> ({b} = '')",
        ]
    return features


def compare_addresses(pairs: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `features`, keeping only pairs whose `left_seq` and `right_seq` are both cleaned sales."""
    referenced_seqs = pairs.selectExpr(
        "explode(array(left_seq, right_seq)) AS seq"
    ).distinct()
    normalised = normalise_spelling(sales.join(referenced_seqs, "seq")).withColumns(
        {
            "outcode": extract_outcode("postcode"),
            "incode": substring_index("postcode", " ", -1),
        }
    )
    addresses = materialise(
        normalised.select("seq", struct(*_COMPARED_FIELDS).alias("address"))
    )
    joined = pairs
    for join_key, alias in (("left_seq", "a"), ("right_seq", "b")):
        joined = salted_join(
            joined,
            addresses.toDF(join_key, alias),
            [join_key],
            spread_by="review_id",
            like=pairs,
        )
    return joined.select(*pairs.columns, feature_array(_comparison_features()))


def score_reviews(
    reviews: DataFrame, sales: DataFrame, learn_before: date
) -> DataFrame:
    """Train on the reviews labelled before `learn_before` and score all other reviews."""
    pairs = materialise(compare_addresses(reviews, sales))
    is_training = (col("reviewed_on") < learn_before) & isnotnull("same_property")
    training = pairs.filter(is_training)
    to_score = pairs.filter(~is_training)
    if training.select("same_property").distinct().count() < 2:
        scored = to_score.limit(0).withColumn("probabilities", col("features"))
    else:
        scored = with_probabilities(
            to_score, fit_classifier(training, col("same_property"))
        )
    return scored.selectExpr(
        "review_id",
        "same_property",
        "probabilities[1] AS match_probability",
        "probabilities[1] >= 0.5 AS predicted_same",
    )
