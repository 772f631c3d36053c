"""Parse and format the CSV lines of an extract.

Full extracts quote every field, while monthly files leave some unquoted; one parser handles both.
Spark's CSV reader is not used because it silently repairs malformed quoting, and such lines must
be quarantined instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    trim,
    when,
)

from deedbook.schema import SALE_FIELDS

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNQUOTED_FIELD = r'[^,"]*'
_QUOTED_FIELD = r'(?:"[^"]*")++'
_LINE_PATTERN = rf"\A(?:{_QUOTED_FIELD},|{_UNQUOTED_FIELD},){{{len(SALE_FIELDS) - 1}}}+(?:{_QUOTED_FIELD} *|{_UNQUOTED_FIELD})\z"
_NEXT_FIELD_PATTERN = rf',"?((?<=")[^"]*(?:""[^"]*)*+|{_UNQUOTED_FIELD})'
# Number of leading unquoted fields in a monthly file.
_MONTHLY_UNQUOTED_FIELD_COUNT = 3


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return trim(line) == ""


def is_well_formed(line: Column) -> Column:
    """Check whether the line has exactly 16 fields, each unquoted or properly quoted."""
    return line.rlike(_LINE_PATTERN)


def _has_simple_layout(line: Column, num_unquoted: int) -> Column:
    """Check for `num_unquoted` unquoted fields, then quoted ones with `","` only as a delimiter."""
    quoted_pattern = ",".join(
        ['"[^,"]*"'] + ['"[^"]*"'] * (len(SALE_FIELDS) - num_unquoted - 1)
    )
    return line.rlike(rf"\A{f'{_UNQUOTED_FIELD},' * num_unquoted}{quoted_pattern} *\z")


def split_line(line: Column) -> Column:
    """Split a line into fields, leaving escaped quotes doubled. Return null if it is malformed.

    Nearly all lines have one of two simple layouts that can be split on their delimiters, which is
    several times cheaper than matching each field with a regex.
    """
    quote_parts = split(replace(line, lit('","'), lit('"')), '"')
    fully_quoted = F.slice(quote_parts, 2, len(SALE_FIELDS))
    partly_quoted = concat(
        split(substring_index(line, ",", _MONTHLY_UNQUOTED_FIELD_COUNT), ","),
        F.slice(quote_parts, 2, len(SALE_FIELDS) - _MONTHLY_UNQUOTED_FIELD_COUNT),
    )
    regex_fields = regexp_extract_all(
        concat(lit(","), line), lit(_NEXT_FIELD_PATTERN), 1
    )
    return (
        when(_has_simple_layout(line, 0), fully_quoted)
        .when(_has_simple_layout(line, _MONTHLY_UNQUOTED_FIELD_COUNT), partly_quoted)
        .when(is_well_formed(line), regex_fields)
    )


def extract_price_field(line: Column) -> Column:
    """Extract the raw price (the second field) from a well-formed line without splitting it."""
    return regexp_extract(
        line, rf"\A(?:{_QUOTED_FIELD}|{_UNQUOTED_FIELD}){_NEXT_FIELD_PATTERN}", 1
    )


def to_quoted_line(fields: Sequence[str] = SALE_FIELDS) -> Column:
    """Serialise the columns as a fully quoted CSV line, replacing line breaks with spaces."""
    escaped = [
        expr(f"""replace(CAST({name} AS STRING), '"', '""')""") for name in fields
    ]
    line = concat(lit('"'), concat_ws('","', *escaped), lit('"'))
    return regexp_replace(line, r"[\r\n]", " ")
