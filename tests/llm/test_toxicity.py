"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest

from deedbook.llm import queries
from deedbook.llm.tables import read_corpus
from deedbook.llm.toxicity.lexicon import Lexicon
from deedbook.llm.toxicity.scoring import ToxicityModel, match_clauses, score_toxicity
from deedbook.llm.toxicity.training import fit_toxicity
from tests.builders import frame, read_table_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    write_corpus,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def get_matched_clauses(text: str):
    return match_clauses(pa.array([text]), Lexicon())[0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("The idiot light came on.", [(1.0, "insult")]),
        ("You're an IDIOT", [(2.5, "insult+aimed")]),
        ("He is a total moron.", [(1.25 * 1.5, "insult+aimed")]),
        ("You aren’t an idiot.", [(0.25, "insult+aimed+negated")]),
        ("It is not raining and you are an idiot.", [(2.5, "insult+aimed")]),
        (
            "She said, you idiot. Idiot!",
            [(0.625, "insult+aimed+reported"), (1.0, "insult")],
        ),
        ('The note read "Go. Idiot" twice', [(0.25, "insult+reported")]),
        ("I'm going to kill you.", [(4.0, "threat+aimed")]),
        ("I will never hurt you.", [(0.4, "threat+aimed+negated")]),
        ("Ich werde dich töten.", [(4.0, "threat+aimed")]),
        ("Te voy a matar.", [(4.0, "threat+aimed")]),
        ("Kill yourself", [(3.0, "threat+aimed")]),
        ("I will kill the process, you know.", []),
        ("Smoking can kill you. A closer look at the idiom.", []),
    ],
)
def test_clauses_are_weighted_by_pattern(text, expected):
    assert [
        (clause.weight, clause.pattern) for clause in get_matched_clauses(text)
    ] == expected


def test_clause_offsets_are_correct_at_end_of_long_text():
    text = f"İ\U0001f600\n{LONG_TEXT}. Fine, you idiot! Bye."
    assert [
        text[clause.start : clause.end] for clause in get_matched_clauses(text)
    ] == ["you idiot"]


def test_default_model_flags_attacks_unless_negated_or_reported(spark):
    texts = (
        "You idiot.",
        "I will kill you.",
        "You are no idiot.",
        "He called her an idiot.",
        "Hi.",
    )
    flagged_df = score_toxicity(documents(spark, *texts)).where(
        f"score >= {queries.TOXICITY_THRESHOLD}"
    )
    assert collect_sorted_rows(flagged_df, "doc_id") == [(1,), (2,)]


def test_learns_stems_from_word_variants_not_duplicate_documents(spark):
    def generate_toxic_text(seed: int) -> str:
        words = generate_text(seed, 80).split()
        rng = random.Random(seed)
        for position in (10, 30, 50):
            words[position] = "grobn" + "".join(rng.choices("aeiou", k=2))
        return " ".join(words)

    texts = [
        *map(generate_toxic_text, range(20)),
        *[generate_toxic_text(0) + " harmless"] * 60,
    ]
    texts += [generate_text(seed, 80) for seed in range(100, 400)]
    labels_df = frame(
        spark, [(n, int(n <= 80)) for n in range(1, len(texts) + 1)], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, *texts), labels_df)
    assert list(model.lexicon.stems) == ["grobn"]
    unseen_docs = documents(
        spark, generate_text(500, 80) + " grobnyx or Grobnish grobns", "harmless " * 5
    )
    scores_df = score_toxicity(
        unseen_docs, ToxicityModel.from_json(model.to_json())
    ).orderBy("doc_id")
    assert [row.score >= queries.TOXICITY_THRESHOLD for row in scores_df.collect()] == [
        True,
        False,
    ]


def test_edge_case_rows_and_labels_produce_low_scores(spark):
    labels_df = frame(
        spark,
        [(1, 1), (1, 0), (2, None), (None, 1), (7, 0), (9, 0), (9, 0)],
        LABELS_SCHEMA,
    )
    docs = create_edge_case_documents(spark)
    low_scores_df = score_toxicity(docs, fit_toxicity(docs, labels_df)).where(
        "score > 0 AND score < 0.5"
    )
    assert_same_rows(
        collect_sorted_rows(low_scores_df, "doc_id"),
        [(doc_id,) for doc_id, *_ in EDGE_CASE_ROWS],
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_folder, tmp_path):
    scores_df = queries.toxicity_scores(spark, sample_folder)
    labelled_pdf = scores_df.join(
        read_corpus(spark, sample_folder, "labels"), "doc_id"
    ).toPandas()
    positive_rates = (
        labelled_pdf[labelled_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.8

    label_rows = read_table_rows(sample_folder, "labels")
    for row in label_rows:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    document_rows = read_table_rows(sample_folder, "documents")
    flipped_labels_dir = write_corpus(
        tmp_path, documents=document_rows, labels=label_rows
    )
    assert_same_rows(
        queries.toxicity_scores(spark, flipped_labels_dir).collect(),
        scores_df.collect(),
    )
