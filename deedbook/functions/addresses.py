"""Address normalisation for matching and repair. Keys use it only after the store is rekeyed."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    sequence,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

from deedbook.schema import NAME_FIELDS

POSTCODE_PATTERN = r"\A[A-Z]{1,2}[0-9]{1,2}[A-Z]? [0-9][A-Z]{2}\z"

# Common street suffix abbreviations and their expansions.
STREET_TYPES = {
    "AV": "AVENUE",
    "AVE": "AVENUE",
    "BLVD": "BOULEVARD",
    "CL": "CLOSE",
    "CRES": "CRESCENT",
    "CT": "COURT",
    "DR": "DRIVE",
    "GDNS": "GARDENS",
    "GR": "GROVE",
    "GRN": "GREEN",
    "LN": "LANE",
    "PDE": "PARADE",
    "PK": "PARK",
    "PL": "PLACE",
    "RD": "ROAD",
    "SQ": "SQUARE",
    "ST": "STREET",
    "TER": "TERRACE",
    "TERR": "TERRACE",
    "WY": "WAY",
}
# The subset of abbreviations that is expanded in normalised keys.
_KEY_ABBREVIATIONS = ("AVE", "CL", "DR", "LN", "RD", "ST")
# Synonyms for "flat".
FLAT_LABELS = ("APARTMENT", "APPT", "APT", "FLAT", "FLT")

_ACCENT_FOLDING_MAP = {
    letter: base
    for letter in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def ascii_upper(text: Column | str) -> Column:
    """Upper-case ASCII letters only."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def folded_key(key: str = "property_key") -> Column:
    """Normalise a key's ASCII case and whitespace, and remove its full stops."""
    collapsed = regexp_replace(replace(ascii_upper(key), lit(".")), r"[ \t\xA0]+", " ")
    normalized = trim(regexp_replace(collapsed, " ?, ?", ","))
    # Fast path: most keys are already normalised, and checking is far cheaper than rewriting.
    is_normalized = rlike(key, lit(r"\A[A-Z0-9,]++(?:(?<!,) [A-Z0-9][A-Z0-9,]*+)*+\z"))
    return when(is_normalized, col(key)).otherwise(normalized)


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of a text, which must have at least 3 code points."""
    starts = sequence(lit(1), length(text) - 2)
    return array_distinct(transform(starts, lambda start: substring(text, start, 3)))


def plain_words(text: Column) -> Column:
    """Normalise text to upper-case, single-spaced words without accents or punctuation."""
    unaccented = translate(
        text, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    stripped = regexp_replace(upper(unaccented), r"[\p{M}'\x{2019}]", "")
    expanded = replace(stripped, lit("&"), lit(" AND "))
    normalized = trim(regexp_replace(expanded, r"[^\p{L}\p{N}/-]+", " "))
    # Fast path: most values are already normalised, and checking is far cheaper than rewriting.
    return when(text.rlike(r"\A(?:[A-Z0-9]+(?: [A-Z0-9]+)*+)?\z"), text).otherwise(
        normalized
    )


def normalize_street(words: Column) -> Column:
    """Expand the street suffix in `plain_words` output. A leading ST (Saint) is left unchanged."""
    last_word = substring_index(words, " ", -1)
    suffix_map = map_from_arrays(
        lit(list(STREET_TYPES)), lit(list(STREET_TYPES.values()))
    )
    base_name = nullif(left(words, length(words) - length(last_word)), lit(""))
    return coalesce(concat(base_name, try_element_at(suffix_map, last_word)), words)


def normalize_number(words: Column) -> Column:
    """Normalise a house or flat number's `plain_words`: `12 A` to `12A`, `APT NO 3` to `FLAT 3`."""
    label_pattern = rf"\A(?:{'|'.join(FLAT_LABELS)})(?: NO)?(?: |(?=[0-9]))"
    compacted = regexp_replace(words, r"(?<=[0-9]) (?=[A-Z]\z)| ?(?=-)|(?<=-) ", "")
    normalized = regexp_replace(compacted, label_pattern, "FLAT ")
    return when(words.rlike(r"\A(?:FLAT )?[0-9]*\z"), words).otherwise(normalized)


def normalize_postcode(words: Column) -> Column:
    """Fix the spacing of a postcode's `plain_words`, or return '' if it is not a full postcode."""
    spaced = regexp_replace(replace(words, lit(" ")), r"(?=.{3}\z)", " ")
    normalized = regexp_extract(spaced, POSTCODE_PATTERN, 0)
    return when(words.rlike(POSTCODE_PATTERN), words).otherwise(normalized)


def normalized_key_fields() -> dict[str, Column]:
    """Return the key fields in the normalised form used by a rekeyed store.

    These rules are kept separate from the more aggressive ones above because issued IDs depend on
    them. They are idempotent.
    """
    fields = {
        name: trim(
            regexp_replace(translate(ascii_upper(name), ".,", ""), r"[ \t\xA0]+", " ")
        )
        for name in (*NAME_FIELDS, "postcode")
    }
    street = fields["street"]
    postcode = fields["postcode"]
    for abbrev in _KEY_ABBREVIATIONS:
        street = regexp_replace(street, rf"(?<![^ ]){abbrev}\z", STREET_TYPES[abbrev])
    return fields | {
        "street": street,
        "saon": regexp_replace(fields["saon"], r"\AAPARTMENT(?![^ ])", "FLAT"),
        "postcode": regexp_replace(postcode, r"\A([^ ]{2,4})([^ ]{3})\z", "$1 $2"),
    }
