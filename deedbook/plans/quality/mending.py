"""Standardise addresses and impute missing fields from sales with the same address or postcode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    struct,
    transform,
    when,
)

from deedbook.functions import addresses
from deedbook.functions.keys import has_usable_outcode, extract_outcode
from deedbook.operators.cleaning import with_column_no_pushdown, with_key
from deedbook.operators.sizing import repartition_single_file
from deedbook.operators.skew import salted_join
from deedbook.schema import ADDRESS_FIELDS, TOWN_ADDRESS_FIELDS, NAME_FIELDS
from deedbook.sources.scratch import materialise

# Address fields that are normally the same for every property in a postcode.
_SHARED_FIELDS = ("street", "locality", "town_city", "district", "county")


def _find_postcode_candidates(sales: DataFrame) -> DataFrame:
    """Propose each address's latest usable postcode, provided its sales agree on the outcode."""
    return (
        sales.filter(has_usable_outcode())
        .filter("paon <> '' AND street <> ''")
        .groupBy(*TOWN_ADDRESS_FIELDS, "outcode")
        .agg(count("*").alias("rows"), F.max(struct("seq", "postcode")).alias("last"))
        .groupBy(*TOWN_ADDRESS_FIELDS)
        .agg(
            F.sum("rows").alias("donor_count"),
            count("*").alias("outcode_count"),
            expr("IF(count(*) = 1, max(last.postcode), NULL) AS proposed_postcode"),
        )
    )


def with_proposed_postcodes(sales: DataFrame) -> DataFrame:
    """Return keyed sales with no usable outcode, joined to their address's postcode candidate."""
    invalid_sales = sales.filter(~has_usable_outcode())
    proposals = salted_join(
        invalid_sales,
        _find_postcode_candidates(sales),
        TOWN_ADDRESS_FIELDS,
        "left",
        spread_by="seq",
    )
    return proposals.fillna(0, ["donor_count", "outcode_count"])


def propose_missing_postcodes(sales: DataFrame) -> DataFrame:
    """Propose a postcode and property key for each sale that a load would drop."""
    key_parts_sql = ", ',', ".join(
        [*NAME_FIELDS, "substring_index(proposed_postcode, ' ', 1)"]
    )
    return with_proposed_postcodes(sales).selectExpr(
        "seq",
        "postcode",
        "donor_count",
        "outcode_count",
        "proposed_postcode",
        f"concat({key_parts_sql}) AS proposed_key",
    )


def normalise_spelling(sales: DataFrame) -> DataFrame:
    """Normalise case, accents, punctuation and abbreviations in each cleaned address, row by row."""
    # Looping over an array avoids eight inlined copies, which are too much code for the JIT.
    words = transform(array(*ADDRESS_FIELDS), addresses.plain_words)
    plain_columns = {name: col("_words")[i] for i, name in enumerate(ADDRESS_FIELDS)}
    normalised_columns = {
        **plain_columns,
        "postcode": addresses.normalize_postcode(plain_columns["postcode"]),
        "paon": addresses.normalize_number(plain_columns["paon"]),
        "saon": addresses.normalize_number(plain_columns["saon"]),
        "street": addresses.normalize_street(plain_columns["street"]),
    }
    return (
        with_column_no_pushdown(sales, "_words", words)
        .withColumns(normalised_columns)
        .drop("_words")
    )


def _compute_postcode_majorities(sales: DataFrame) -> DataFrame:
    """Compute `usual_<field>` per postcode: the value on more than half of its sales, or ''."""
    stack_args = ", ".join(f"'usual_{name}', {name}" for name in _SHARED_FIELDS)
    return (
        sales.filter("postcode <> ''")
        .groupBy("postcode", *_SHARED_FIELDS)
        .count()
        .selectExpr(
            "*", f"stack({len(_SHARED_FIELDS)}, {stack_args}) AS (field, value)"
        )
        .groupBy("postcode", "field", "value")
        .agg(F.sum("count").alias("votes"))
        .groupBy("postcode")
        .pivot("field", [f"usual_{name}" for name in _SHARED_FIELDS])
        .agg(expr("IF(2 * max(votes) > sum(votes), max_by(value, votes), '')"))
    )


def _impute_from_postcode_majority(sales: DataFrame) -> DataFrame:
    """Impute empty fields and correct street typos using the postcode's majority values.

    Streets that differ in a digit are treated as different streets, not typos.
    """
    is_street_typo = expr(
        "usual_street NOT IN ('', street) AND levenshtein(street, usual_street, 2) > 0"
        " AND regexp_replace(street, '[^0-9]', '') = regexp_replace(usual_street, '[^0-9]', '')"
    )
    imputed_columns = {
        name: expr(f"coalesce(nullif({name}, ''), usual_{name}, '')")
        for name in _SHARED_FIELDS
    }
    return (
        salted_join(
            sales,
            _compute_postcode_majorities(sales),
            ["postcode"],
            "left",
            spread_by="seq",
        )
        .withColumn(
            "street", when(is_street_typo, col("usual_street")).otherwise(col("street"))
        )
        .withColumns(imputed_columns)
        .select(*sales.columns)
    )


def standardise_sale_addresses(sales: DataFrame) -> DataFrame:
    """Standardise each keyed sale's address and return it with the original and new keys.

    Spelling is normalised first. Typos and empty fields are then fixed from sales in the same
    postcode, and finally missing or invalid postcodes are imputed from sales at the same address.
    Values that cannot be inferred stay empty.
    `changed_fields` lists the fields that differ from the cleaned input.
    """
    original = repartition_single_file(sales, "seq").select(
        "seq", struct(*ADDRESS_FIELDS).alias("given"), *ADDRESS_FIELDS
    )
    imputed = with_key(
        materialise(
            _impute_from_postcode_majority(materialise(normalise_spelling(original)))
        )
    )
    recovered = with_proposed_postcodes(imputed).withColumn(
        "postcode", coalesce("proposed_postcode", "postcode")
    )
    standardised = imputed.filter(has_usable_outcode()).unionByName(
        recovered.select(*imputed.columns)
    )
    changed_fields = [
        expr(f"IF({name} <> given.{name}, '{name}', NULL)") for name in ADDRESS_FIELDS
    ]
    original_key_parts = [
        *(f"given.{name}" for name in NAME_FIELDS),
        extract_outcode("given.postcode"),
    ]
    return with_key(standardised).select(
        "seq",
        *ADDRESS_FIELDS,
        "outcode",
        "property_key",
        concat_ws(",", *original_key_parts).alias("original_key"),
        concat_ws(",", *changed_fields).alias("changed_fields"),
    )
