"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedbook.llm import queries
from deedbook.llm.secret_scan.scan import find_secrets, redact_secrets
from deedbook.llm.secret_scan.trigrams import required_trigrams, trigrams_of
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    write_corpus,
)

SECRET_EXAMPLES = {
    "assign": "Api_Key: 'made-up'",
    "access": "AKIA" + "X" * 16,
    "hex": "0a" * 12,
    "github_token": "ghp_" + "x" * 36,
    "gitlab_token": "glpat-" + "x" * 20,
    "slack_token": "xoxb-" + "x" * 10,
    "stripe_key": "sk_live_" + "x" * 16,
    "google_key": "AIza" + "x" * 35,
    "web_token": ".".join(["eyJ" + "x" * 8] * 3),
    "authorization": "Authorization: Bearer " + "x" * 12,
    "url_password": "ftp://nobody:made-up@example.org",
    "private_key": f"-----BEGIN PRIVATE KEY-----\n{'x' * 64}\nxx==\n-----END PRIVATE KEY-----",
}


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    [
        ("Abcd", [["abcd"]]),
        ("abc.*(de|fg)h", [["abc", "deh"], ["abc", "fgh"]]),
        ("ab_?c", [["abc"], ["ab_c"]]),
        ("(abc)+(def)*", [["abc"]]),
        ("abc|abcd", [["abc"]]),
        ("abc|d", [[]]),
        ("a[^b]c", [[]]),
        ("[0-9a-f]{24,}", [[]]),
    ],
)
def test_derives_required_trigrams_from_regex(pattern, clauses):
    expected = {frozenset().union(*map(trigrams_of, clause)) for clause in clauses}
    assert required_trigrams(pattern) == expected


REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "B", "ab", "aba", "é", "[ab]", "[^a]", ".", r"\b", "(?=a)", "(?i:Ab)"]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            "{}{} {}{} ({}|{}) ({})?{} ({})+{} ({})*{} ({}){{2}}{}".split()
        ),
        inner,
        inner,
    ),
    max_leaves=8,
)


@settings(deadline=None, max_examples=500)
@given(
    REGEX_STRATEGY, st.lists(st.text("aabBé ", max_size=10), min_size=10, max_size=10)
)
def test_every_regex_match_satisfies_trigram_query(pattern, texts):
    query = required_trigrams(pattern)
    for match in filter(None, (re.search(pattern, text, re.ASCII) for text in texts)):
        assert any(clause <= trigrams_of(match[0]) for clause in query)


def test_reports_full_assignment_but_redacts_only_its_value(spark):
    docs = documents(spark, 'é "ApiKey" : "made-up", password=short, passwd=sixsix')
    assert collect_sorted_rows(find_secrets(docs)) == [
        (1, (("assign", 3, 21), ("assign", 40, 53)))
    ]
    assert collect_sorted_rows(redact_secrets(docs), "text") == [
        ('é "ApiKey" : "[REDACTED]", password=short, passwd=[REDACTED]',)
    ]


def test_overlapping_secrets_get_one_placeholder(spark):
    texts = [
        f"é token=x{'a' * 24}x and {SECRET_EXAMPLES['access']}.",
        SECRET_EXAMPLES["private_key"] + " after",
    ]
    redacted_df = redact_secrets(documents(spark, *texts))
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (1, "é token=[REDACTED] and [REDACTED]."),
        (2, "[REDACTED] after"),
    ]


def test_edge_case_rows_without_secrets_are_unchanged(spark):
    docs = create_edge_case_documents(spark)
    assert_same_rows(
        find_secrets(docs).collect(), [(doc_id, []) for doc_id, *_ in EDGE_CASE_ROWS]
    )
    redacted_df = redact_secrets(docs)
    assert (redacted_df.columns, collect_sorted_rows(redacted_df)) == (
        docs.columns,
        collect_sorted_rows(docs),
    )
