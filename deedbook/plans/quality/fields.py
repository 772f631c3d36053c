"""Field profiling and validation for a sales extract."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    when,
)

from deedbook.functions.addresses import POSTCODE_PATTERN
from deedbook.functions.dates import sale_date
from deedbook.operators.sizing import repartition_single_file
from deedbook.schema import VALID_CODES, KEY_FIELDS, SALE_FIELDS


def profile_fields(raw_sales: DataFrame) -> DataFrame:
    """Return each field's null and empty counts, and its non-empty cardinality, max length and mode."""
    stack_args = ", ".join(f"'{name}', CAST({name} AS STRING)" for name in SALE_FIELDS)
    value_counts = (
        repartition_single_file(raw_sales, "seq")
        .selectExpr(f"stack({len(SALE_FIELDS)}, {stack_args}) AS (field_name, value)")
        .groupBy("field_name", "value")
        .count()
    )
    zero_counts = raw_sales.sparkSession.range(1).select(
        explode(lit(list(SALE_FIELDS))).alias("field_name"), lit(0).alias("count")
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("sum(IF(value = '', count, 0)) AS empty_count"),
            expr("count_if(value <> '') AS distinct_count"),
            expr("coalesce(max(length(value)), 0) AS max_length"),
            expr(
                "min_by(value, (-count, value)) FILTER (WHERE value <> '') AS top_value"
            ),
            expr("max(IF(value <> '', count, 0)) AS top_count"),
        )
    )


def build_field_rules() -> dict[str, Column]:
    """Return the validation predicate for each checked field of a cleaned sale."""
    return {
        "tran_uid": col("tran_uid") != "",
        "price": col("price") >= 1,
        "date_tran": sale_date().isNotNull(),
        "postcode": col("postcode").rlike(POSTCODE_PATTERN),
        **{name: col(name).isin(*codes) for name, codes in VALID_CODES.items()},
    }


def find_rule_violations(sales: DataFrame) -> DataFrame:
    """Return one row per sale and field that fails validation. Missing values also fail."""
    violations = [
        when(rule, None).otherwise(
            expr(
                f"struct('{name}' AS field_name, coalesce(string({name}), '') AS bad_value)"
            )
        )
        for name, rule in build_field_rules().items()
    ]
    exploded = sales.select("seq", explode(array(*violations)).alias("violation"))
    return exploded.filter("violation IS NOT NULL").select("seq", "violation.*")


def missing_parts(sales: DataFrame) -> DataFrame:
    """Count how often each of the 32 combinations of missing key fields occurs per district."""
    missing_field_names = [when(col(name) == "", name) for name in KEY_FIELDS]
    district_total = F.sum("sale_count").over(Window.partitionBy("district"))
    return (
        sales.groupBy(
            "district", concat_ws(",", *missing_field_names).alias("missing_parts")
        )
        .agg(
            count("*").alias("sale_count"),
            count_distinct("property_key").alias("property_count"),
        )
        .withColumn("district_share", col("sale_count") / district_total)
    )
