from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from deedbook.llm import merkle
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)

TEXT_STRATEGY = st.text("ab.!\n é", max_size=30)


def diff_texts(old: str, new: str) -> dict:
    return merkle.difference(merkle.build_tree(old), merkle.build_tree(new))


def get_chars_outside_spans(text: str, spans) -> list[str]:
    return sorted(
        c
        for i, c in enumerate(text)
        if not any(start <= i < end for start, end in spans)
    )


@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_root_digests_match_iff_texts_are_equal(left, right):
    assert merkle.build_tree(left)["length"] == len(left)
    root_digests = {merkle.build_tree(text)["digest"] for text in (left, right)}
    assert len(root_digests) == len({left, right})


@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_chars_outside_diff_spans_are_common_to_both_texts(old, new):
    diff = diff_texts(old, new)
    assert get_chars_outside_spans(old, diff["removed"]) == get_chars_outside_spans(
        new, diff["added"]
    )
    assert 0 <= diff["likeness"] == diff_texts(new, old)["likeness"] <= 1


def test_inserting_paragraph_leaves_other_sections_unchanged():
    text = generate_text(1, 5_000)
    before, after = (
        merkle.build_tree(t)["children"] for t in (text, "A new opening.\n" + text)
    )
    assert len(before) > 5 and before[1:] == after[1 - len(before) :]


def test_locates_edits_using_only_stored_fingerprints(spark, tmp_path):
    versions = {
        "before": ["Same.", "Première. Second. Third.\n\nEnd.", None, "Gone."],
        "after": ["Same.", "Première. Other one. Third.\n\nEnd.", "New."],
    }
    for name, texts in versions.items():
        merkle.fingerprint(documents(spark, *texts)).write.parquet(str(tmp_path / name))
    edits_df = merkle.locate_edits(
        *(spark.read.parquet(str(tmp_path / name)) for name in versions)
    )
    assert collect_sorted_rows(edits_df, "doc_id", "removed", "added", "likeness") == [
        (2, ((10, 18),), ((10, 21),), 1 - 19 / 63),
        (3, (), ((0, 4),), 0.0),
    ]


def test_fingerprints_every_edge_case_row(spark):
    docs = create_edge_case_documents(spark)
    expected = [
        (doc_id, merkle.build_tree(text or "")["digest"].hex())
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_sorted_rows(merkle.fingerprint(docs), "doc_id", "root"), expected
    )
    versions_df = merkle.compare_versions(
        docs.withColumn("same", col("text")), ["same"], ["doc_id"]
    )
    assert_same_rows(
        collect_sorted_rows(
            versions_df.filter("same.likeness = 1"), "doc_id", "same.root"
        ),
        expected,
    )
    assert merkle.fingerprint(documents(spark)).collect() == []
