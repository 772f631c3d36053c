"""Tests for the predefined queries and the pipeline on sample, edge-case and empty tables."""

import inspect

import pyarrow as pa
import pytest

import corpus_pipeline
from deedbook.crosscheck import has_sql, load_sql
from deedbook.llm import queries
from deedbook.llm.tables import read_corpus
from deedbook.llm.tokens.vocabulary import Vocabulary, resolve_tokenizer_path
from deedbook.sources.scratch import materialise
from tests.builders import read_table_rows
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, write_corpus

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


@pytest.mark.parametrize("name", list(filter(has_sql, QUERIES)))
def test_query_matches_reference_sql(spark, sample_folder, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, sample_folder), load_sql(name), sample_folder
        )
        > 0
    )


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    encoded = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=EDGE_CASE_ROWS)
    ).collect()
    assert encoded and all(row.n_tokens > 0 for row in encoded)


def test_each_pipeline_stage_applies_its_transformation(spark, sample_folder, tmp_path):
    rows = [
        row
        for row in read_table_rows(sample_folder, "documents")
        if row["n_chars"] > 1_500
    ][:150]
    original = rows[0]
    # Inject a fake password for the redaction stage to remove.
    original["text"] += " password=made-up-for-the-test"
    injected_texts = {
        -1: "0 1 2 3 4 5",
        10**6: original["text"],
        10**6 + 1: original["text"] + " more",
    }
    rows += [
        original | {"doc_id": doc_id, "text": text}
        for doc_id, text in injected_texts.items()
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows)

    docs = read_corpus(spark, corpus_dir)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(original)
        docs = materialise(stage(spark, docs, corpus_dir))
        stage_outputs.append(docs.collect())
    language_filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    def get_doc_ids(stage_rows) -> set[int]:
        return {row["doc_id"] for row in stage_rows}

    assert get_doc_ids(rows) - get_doc_ids(language_filtered) == {-1}
    assert original["doc_id"] in get_doc_ids(deduplicated) and not get_doc_ids(
        deduplicated
    ) & set(injected_texts)
    assert get_doc_ids(redacted) == get_doc_ids(deduplicated)
    assert all(
        "made-up" not in row.text and row.n_chars == len(row.text) for row in redacted
    )
    assert set(mixed) < set(redacted) and len(set(mixed)) < len(mixed)
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(queries.RANKS_FILE))
    decoded = vocabulary.decode(pa.array([row.ids for row in encoded])).cast(
        pa.string()
    )
    decoded_rows = zip([row.doc_id for row in encoded], decoded.to_pylist())
    assert_same_rows(decoded_rows, [(row.doc_id, row.text) for row in mixed])
