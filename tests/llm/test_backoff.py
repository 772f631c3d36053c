import math
import re
from collections import Counter

import pytest

from deedbook.llm import backoff
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)

COLUMNS = "doc_id", "n_words", "matched", "log10_score"


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()))


def count_ngrams(texts, order: int) -> Counter:
    return Counter(
        words[start : start + n]
        for words in map(words_of, texts)
        for start in range(len(words))
        for n in range(min(order, len(words) - start) + 1)
    )


def compute_reference_score(text: str | None, counts: Counter, order: int) -> tuple:
    words = words_of(text)
    log10_score = 0.0
    match_counts = [0] * (order + 1)
    for end in range(1, len(words) + 1):
        ngram = words[max(end - order, 0) : end]
        backoff_weight = 1.0
        while ngram and not counts[ngram]:
            ngram = ngram[1:]
            backoff_weight = backoff_weight * 0.4
        log10_score += math.log10(
            backoff_weight
            * (counts[ngram] if ngram else 1)
            / max(counts[ngram[:-1]], 1)
        )
        match_counts[len(ngram)] += 1
    return len(words), match_counts, log10_score


@pytest.fixture(params=["direct", "relayed"])
def route(request, monkeypatch):
    """Run a test with direct routing, then with the relayed routing used for corpora with many blocks."""
    if request.param == "relayed":
        monkeypatch.setattr(backoff, "_DIRECT_BLOCKS", 1)


def test_score_matches_hand_computed_value(spark):
    first_doc_score = backoff.score_against_rest(
        documents(spark, "A b c d", "a b x b c")
    ).filter("doc_id = 1")
    expected = (1 / 5) * (1 / 1) * (0.4 * 1 / 2) * (0.4**3 / 5)
    assert_same_rows(
        collect_sorted_rows(first_doc_score, "matched", "perplexity"),
        [((1, 1, 2, 0), expected**-0.25)],
    )


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_brute_force(spark, order):
    texts = [generate_text(seed, seed * 3, vocabulary=6) for seed in range(40)]
    counts = count_ngrams(texts, order)
    expected = [
        (
            doc_id,
            *compute_reference_score(text, counts - count_ngrams([text], order), order),
        )
        for doc_id, text in enumerate(texts, start=1)
    ]
    scores = backoff.score_against_rest(documents(spark, *texts).repartition(5), order)
    assert_same_rows(collect_sorted_rows(scores, *COLUMNS), expected)


def test_edge_case_rows_are_scored_as_separate_documents(spark, route):
    counts = count_ngrams([text for _, text, *_ in EDGE_CASE_ROWS], 3)
    expected = [
        (doc_id, *compute_reference_score(text, counts - count_ngrams([text], 3), 3))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_sorted_rows(
            backoff.score_against_rest(create_edge_case_documents(spark)), *COLUMNS
        ),
        expected,
    )


def test_relayed_routing_pre_aggregates_hot_word_counts(spark, monkeypatch):
    monkeypatch.setattr(backoff, "_DIRECT_BLOCKS", 1)
    docs = spark.range(16, numPartitions=16).selectExpr(
        "id AS doc_id", "'the the' AS text"
    )
    ngrams, _ = backoff._route_to_shards(backoff._write_blocks(docs), 1, shards=8)
    partial_counts = [count for row in ngrams.collect() for count in row.counts]
    assert len(partial_counts) <= 4 and sum(partial_counts) == 32


def test_perplexity_is_null_for_corpus_without_words(spark):
    scores = backoff.score_against_rest(documents(spark, None, " "))
    assert collect_sorted_rows(scores, "log10_score", "perplexity") == [(0.0, None)] * 2


def test_saved_model_scores_new_documents(spark, tmp_path, monkeypatch, route):
    train_texts, test_texts = (
        [generate_text(seed + offset, 50, vocabulary=9) for seed in range(9)]
        for offset in (0, 7)
    )
    backoff.count_ngrams(documents(spark, *train_texts).repartition(3), str(tmp_path))
    model = backoff.NgramModel.load(spark, str(tmp_path))
    monkeypatch.setattr(backoff, "_NGRAMS_PER_SHARD", 3)
    scores = backoff.score_against(
        documents(spark, *test_texts, "unheard of", None).repartition(3), model
    )
    counts = count_ngrams(train_texts, 3)
    expected = [
        (doc_id, *compute_reference_score(text, counts, 3))
        for doc_id, text in enumerate([*test_texts, "unheard of", ""], 1)
    ]
    assert_same_rows(collect_sorted_rows(scores, *COLUMNS), expected)
