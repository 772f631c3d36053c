"""Scan documents for secrets: prefilter with the trigram index, then verify with each rule's regex.

Rules with no required trigrams, such as one matching any long hex number, run on every text.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    when,
)

from deedbook.llm.secret_scan.index import TrigramIndex, text_key
from deedbook.llm.secret_scan.rules import DEFAULT_RULES, Rule
from deedbook.llm.secret_scan.trigrams import MATCH_ALL, required_trigrams
from deedbook.llm.tables import pack_row, sanitize_text
from deedbook.llm.tasks import map_columns, runs_in_steps
from deedbook.operators import sizing
from deedbook.operators.skew import salted_join
from deedbook.sources.scratch import new_scratch_path

Span = tuple[str, int, int]


@runs_in_steps
def _candidates(
    docs: DataFrame, rules: Sequence[Rule], index: TrigramIndex | None
) -> DataFrame:
    index = index or TrigramIndex.build(docs, new_scratch_path(docs.sparkSession))
    queries = enumerate(required_trigrams(rule.pattern) for rule in rules)
    return index.candidates(
        {rule_id: query for rule_id, query in queries if query != MATCH_ALL}
    )


def _with_candidate_rules(
    docs: DataFrame,
    passthrough_col: Column,
    rules: Sequence[Rule],
    index: TrigramIndex | None,
) -> DataFrame:
    """Return `passthrough_col` as `carried`, the `text`, and the indices of its candidate `rules`."""
    candidates_df = _candidates(docs, rules, index)
    df = docs.select(
        passthrough_col.alias("carried"),
        "doc_id",
        sanitize_text().alias("text"),
        text_key(),
    )
    if candidates_df.count() <= sizing.get_int_setting(
        docs.sparkSession, sizing.BROADCAST_KEYS_SETTING
    ):
        df = df.join(broadcast(candidates_df), "text_key", "left")
    else:
        df = salted_join(df, candidates_df, ["text_key"], "left", spread_by="doc_id")
    match_all_ids = [
        i
        for i, rule in enumerate(rules)
        if required_trigrams(rule.pattern) == MATCH_ALL
    ]
    rule_ids = concat(
        lit(match_all_ids).cast("array<int>"), coalesce("queries", array())
    )
    return df.select("carried", "text", rule_ids.alias("rules"))


def _match_rules(
    text: str, rule_ids: Sequence[int], rules: Sequence[Rule], secret_only: bool = False
) -> list[Span]:
    matches = [
        (start, i, end)
        for i in rule_ids
        for start, end in rules[i].spans(text, secret_only)
    ]
    return [
        (rules[rule_id].kind, start, end) for start, rule_id, end in sorted(matches)
    ]


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: TrigramIndex | None = None,
) -> DataFrame:
    """Return `doc_id` and `spans`, each with a `kind`, `start` and exclusive `end` in code points.

    Spans are sorted by start offset, then rule order, and spans from different rules may overlap.
    Null texts and texts without secrets get an empty list. If provided, `index` must cover all the
    texts; otherwise an index is built for this scan.
    """

    def scan_batch(texts: pa.Array, rule_ids: pa.Array) -> Sequence:
        return [
            [
                _match_rules(*row, rules)
                for row in zip(texts.to_pylist(), rule_ids.to_pylist())
            ]
        ]

    input_df = _with_candidate_rules(docs, col("doc_id"), rules, index)
    output_schema = "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    return map_columns(input_df, ["text", "rules"], scan_batch, output_schema).toDF(
        "doc_id", "spans"
    )


def _redact_text(text: str, spans: Sequence[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], placeholder
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: TrigramIndex | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in `text` with one `placeholder`.

    All rows are returned with everything else unchanged, and null texts stay null.
    """

    def redact_batch(texts: pa.Array, rule_ids: pa.Array) -> Sequence:
        rows = zip(texts.to_pylist(), rule_ids.to_pylist())
        matches = (
            (text, _match_rules(text, ids, rules, secret_only=True))
            for text, ids in rows
        )
        return [[_redact_text(text, spans, placeholder) for text, spans in matches]]

    # Replace the packed row's text with a not-null flag to avoid carrying the text twice.
    row_without_text = pack_row().withField("text", isnotnull("text"))
    input_df = _with_candidate_rules(docs, row_without_text, rules, index)
    redacted_df = map_columns(input_df, ["text", "rules"], redact_batch, "text STRING")
    row = col("carried").withField("text", when(col("carried.text"), col("text")))
    return redacted_df.select(row.alias("row")).select("row.*")
