"""Column expressions that extract language signals from web pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    try_element_at,
)

# Country-code top-level domains (TLDs), grouped by their dominant language.
_TLDS_BY_LANGUAGE = {
    "en": "uk us au nz ie",
    "de": "de at li",
    "fr": "fr mc",
    "es": "es mx ar cl pe uy",
    "pt": "pt br",
    "it": "it",
    "nl": "nl",
    "pl": "pl",
    "sv": "se",
    "tr": "tr",
    "ru": "ru",
    "ja": "jp",
    "ko": "kr",
    "zh": "cn tw",
}
LANGUAGE_BY_TLD = {
    tld: language
    for language, tlds in _TLDS_BY_LANGUAGE.items()
    for tld in tlds.split()
}

# Unclosed scripts, styles and comments extend to the end of the page, as in a browser.
_HIDDEN_HTML_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*+>|&#?\w++;"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
# Under a country-code TLD, labels such as "co" are part of the public suffix (e.g. "co.uk").
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def _extract_lowercase(text: Column, pattern: str) -> Column:
    return nullif(lower(regexp_extract(text, pattern, 1)), lit(""))


def extract_visible_text(html: Column) -> Column:
    return regexp_replace(
        regexp_replace(html, _HIDDEN_HTML_PATTERN, " "), _TAG_OR_ENTITY_PATTERN, " "
    )


def extract_declared_language(html: Column) -> Column:
    """Extract the language code, without region, from `<html>` or else a content-language tag."""
    return coalesce(
        *(
            _extract_lowercase(html, pattern)
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )


def extract_host(url: Column) -> Column:
    return _extract_lowercase(url, _HOST_PATTERN)


def extract_domain(host: Column) -> Column:
    """Extract the registered domain of a host. A host without a dot is returned unchanged."""
    return coalesce(_extract_lowercase(host, _DOMAIN_PATTERN), host)


def language_from_tld(host: Column) -> Column:
    language_map = create_map(
        *(lit(part) for entry in LANGUAGE_BY_TLD.items() for part in entry)
    )
    return try_element_at(language_map, _extract_lowercase(host, r"\.([^.]+)$"))


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Return `page_id` with the `text`, `declared` language and `host` from `html` and `url`."""
    return pages.select(
        "page_id",
        extract_visible_text(col("html")).alias("text"),
        extract_declared_language(col("html")).alias("declared"),
        extract_host(col("url")).alias("host"),
    )


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Return the same signals for plain documents, with `declared` null and `source` as `host`."""
    null_declared = lit(None).cast("string").alias("declared")
    return docs.select("doc_id", "text", null_declared, col("source").alias("host"))
