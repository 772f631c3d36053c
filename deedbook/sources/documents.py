"""JSON Lines formats: key/value envelopes for staged sales, property and transaction documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    size,
    split,
    when,
)

from deedbook.functions.csv_fields import is_blank
from deedbook.functions.keys import parse_key
from deedbook.operators.cleaning import with_column_no_pushdown
from deedbook.operators.parsing import BAD_PRICE, BLANK, MALFORMED
from deedbook.operators.sizing import repartition_single_file
from deedbook.schema import KEY_FIELDS

BAD_KEY = "bad_key"
UNKNOWN_KIND = "unknown_kind"

# Column name to JSON field name mappings for the three document types.
ENVELOPE_JSON_FIELDS = {
    "tran_uid": "Tran_uid",
    "price": "Price",
    "date_tran": "Date_tran",
    "postcode": "Postcode",
    "ptype": "PType",
    "old_new": "Old_New",
    "duration": "Duration",
    "town_city": "Town_City",
    "district": "District",
    "county": "County",
    "ppd_cat": "PPD_cat",
    "record_stat": "Record_stat",
}
PROPERTY_JSON_FIELDS = {
    "property_id": "PropertyID",
    "postcode": "Postcode",
    "paon": "PAON",
    "saon": "SAON",
    "street": "Street",
    "locality": "Locality",
    "town_city": "TownCity",
    "district": "District",
    "county": "County",
}
TRANSACTION_JSON_FIELDS = {
    "property_id": "PropertyID",
    "tran_uid": "Tran_uid",
    "price": "Price",
    "date_tran": "Date_Tran",
    "ptype": "PType",
    "old_new": "Old_New",
    "duration": "Duration",
    "ppd_cat": "PPD_cat",
    "record_stat": "Record_stat",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _json_fields_schema(json_fields: dict[str, str]) -> str:
    """Build the struct DDL. Price is a VARIANT so a type mismatch doesn't affect other fields."""
    field_ddls = [
        f"{field} {'VARIANT' if c == 'price' else 'STRING'}"
        for c, field in json_fields.items()
    ]
    return f"STRUCT<{', '.join(field_ddls)}>"


def _with_parsed_document(lines: DataFrame, document_schema: str) -> DataFrame:
    """Add a `document` column, which is null unless the whole line is a single JSON object.

    Spark's parser ignores trailing content after a value. Wrapping the line makes that content a
    parse error unless it is a valid continuation of the wrapper. No content is valid in both an
    object and a single-element array, so the line is checked in both wrappers.
    """
    wrapped = concat(lit('{"line":'), "raw_line", lit(',"complete":true}'))
    parsed = from_json(
        wrapped, f"line {document_schema}, complete BOOLEAN", _STRICT_JSON_OPTIONS
    )
    is_single_value = json_array_length(concat(lit("["), "raw_line", lit("]"))) == 1
    lines = repartition_single_file(lines, "seq")
    documents = with_column_no_pushdown(
        lines, "document", when(is_single_value, parsed)
    )
    return documents.withColumn(
        "document", expr("IF(document.complete, document.line, NULL)")
    )


def _flatten_json_fields(parent: str, json_fields: dict[str, str]) -> list[str]:
    """Return SQL expressions that flatten the `parent` struct into columns.

    Missing strings become '', and a price that is not a 64-bit JSON integer becomes null.
    """
    string_template = "coalesce({0}, '') AS {1}"
    bigint_template = (
        "IF(schema_of_variant({0}) = 'BIGINT', CAST({0} AS BIGINT), NULL) AS {1}"
    )
    return [
        (bigint_template if column == "price" else string_template).format(
            f"{parent}.{field}", column
        )
        for column, field in json_fields.items()
    ]


def to_document_struct(json_fields: dict[str, str]) -> Column:
    """Pack the columns into a struct, aliased to their JSON field names."""
    return expr(
        f"struct({', '.join(f'{c} AS {field}' for c, field in json_fields.items())})"
    )


def to_envelopes(sales: DataFrame) -> DataFrame:
    """Convert keyed sales to `key` and `value`, retaining `seq` to preserve order across files."""
    lineage_cols = [
        column for column in ("seq", "file_month") if column in sales.columns
    ]
    key = col("property_key").alias("key")
    value = to_document_struct(ENVELOPE_JSON_FIELDS).alias("value")
    return sales.select(*lineage_cols, key, value)


def from_envelopes(envelopes: DataFrame) -> DataFrame:
    """Invert `to_envelopes`. Columns other than `key` and `value` are passed through."""
    value_exprs = [
        f"value.{field} AS {column}" for column, field in ENVELOPE_JSON_FIELDS.items()
    ]
    flattened = envelopes.selectExpr(
        "* EXCEPT (key, value)", "key AS property_key", *value_exprs
    )
    return flattened.withColumns(parse_key())


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Parse unvalidated staged JSON lines into keyed sales, setting `reason` on invalid rows."""
    reason = (
        when(is_blank(col("raw_line")), BLANK)
        .when(isnull("document"), MALFORMED)
        .when(size(split("property_key", ",")) != len(KEY_FIELDS), BAD_KEY)
        .when(isnull("price"), BAD_PRICE)
    )
    return (
        _with_parsed_document(
            lines,
            f"STRUCT<key STRING, value {_json_fields_schema(ENVELOPE_JSON_FIELDS)}>",
        )
        .selectExpr(
            "*",
            "coalesce(document.key, '') AS property_key",
            *_flatten_json_fields("document.value", ENVELOPE_JSON_FIELDS),
        )
        .withColumns({**parse_key(), "reason": reason})
        .drop("document")
    )


def parse_mixed(lines: DataFrame) -> DataFrame:
    """Parse mixed property and transaction documents into the union of their columns.

    Valid rows get a `kind`; invalid rows get a `reason`.
    """
    json_fields = {**PROPERTY_JSON_FIELDS, **TRANSACTION_JSON_FIELDS}
    kind = when(isnotnull("document.Tran_uid"), "transaction").when(
        isnotnull("document.PAON"), "property"
    )
    reason = (
        when(is_blank(col("raw_line")), BLANK)
        .when(isnull("document"), MALFORMED)
        .when(kind.isNull(), UNKNOWN_KIND)
    )
    return (
        _with_parsed_document(lines, _json_fields_schema(json_fields))
        .selectExpr("*", *_flatten_json_fields("document", json_fields))
        .withColumns({"kind": kind, "reason": reason})
        .drop("document")
    )
