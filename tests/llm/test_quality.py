import re
from collections import Counter

from pyspark.sql.functions import col

from deedbook.llm import quality, queries
from deedbook.llm.tables import read_corpus
from tests.builders import frame
from tests.compare import assert_same_rows, get_query_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_reference_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    texts = [
        *("a " * count for count in (7, 8, 9)),
        "a\n \n \na\na\r\n a",
        "#*$%&|<> && \\",
        *(generate_text(seed, 300, vocabulary=2) for seed in range(20)),
    ]
    expected = [
        (doc_id, *compute_reference_metrics(text))
        for doc_id, text in enumerate(texts, start=1)
    ]
    assert_same_rows(
        collect_sorted_rows(
            quality.compute_metrics(documents(spark, *texts)),
            "doc_id",
            *BASE_METRIC_COLUMNS,
        ),
        expected,
    )


def test_computes_metrics_for_each_edge_case_row_without_python_udfs(spark):
    metrics_df = quality.compute_metrics(create_edge_case_documents(spark))
    expected = [
        (doc_id, *compute_reference_metrics(text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_sorted_rows(metrics_df, "doc_id", *BASE_METRIC_COLUMNS), expected
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(metrics_df, "simple"))


def test_base_rules_fail_just_past_their_thresholds(spark):
    def build_text_with_repeat(filler_word_count: int) -> str:
        passage = " ".join(f"p{n}" for n in range(15))
        return " ".join(
            [passage, *(f"w{n}" for n in range(filler_word_count)), passage]
        )

    docs = documents(
        spark,
        generate_text(1, 19),
        generate_text(1, 20),
        build_text_with_repeat(70),
        build_text_with_repeat(69),
    )
    decisions_df = quality.apply_policy(
        quality.build_metrics_table(docs), quality.BASE_POLICY
    )
    assert collect_sorted_rows(decisions_df, "doc_id", "kept") == [
        (1, False),
        (2, True),
        (3, True),
        (4, False),
    ]


def test_policies_give_different_results_on_same_stored_metrics(spark, tmp_path):
    clean_text = generate_text(1, 200)
    docs = documents(spark, clean_text, clean_text + " Lorem ipsum", clean_text.upper())
    quality.build_metrics_table(docs, str(tmp_path / "ledger"))
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    failed_rules_df = metrics_df.select("doc_id", quality.rule_names(col("failures")))
    assert collect_sorted_rows(failed_rules_df) == [
        (1, ()),
        (2, ("placeholder_text",)),
        (3, ("shouting",)),
    ]
    for policy, expected_ids in (
        (quality.PROSE_POLICY, [1, 2]),
        (quality.STRICT_POLICY, [1]),
    ):
        accepted_df = quality.apply_policy(metrics_df, policy).where("kept")
        assert collect_sorted_rows(accepted_df, "doc_id", "policy") == [
            (doc_id, policy.version) for doc_id in expected_ids
        ]


def test_ablation_reports_marginal_impact_of_each_rule(spark):
    failures = [
        (["shouting"], 100),
        (["shouting"], 50),
        (["shouting", "many_symbols"], 7),
        (["short_words", "cut_off_lines"], 30),
        (["short_words"], 9),
        ([], 1),
    ]
    rows = [(quality.rule_bitmask(rules), word_count) for rules, word_count in failures]
    report_df = quality.ablate_rules(
        frame(spark, rows, "failures BIGINT, n_words BIGINT")
    )
    assert collect_sorted_rows(report_df.where("failing_documents > 0")) == [
        ("cut_off_lines", 1, 1, 30, ("short_words",)),
        ("many_symbols", 1, 0, 0, ("shouting",)),
        ("short_words", 2, 1, 30, ()),
        ("shouting", 3, 2, 150, ()),
    ]


def test_prose_policy_agrees_with_quality_labels(spark, sample_folder):
    decisions_df = queries.quality_verdicts(spark, sample_folder).where(
        "NOT base_failed"
    )
    labelled_pdf = decisions_df.join(
        read_corpus(spark, sample_folder, "labels"), "doc_id"
    ).toPandas()
    pass_rates = labelled_pdf.groupby("quality").kept.mean()
    assert pass_rates[0] <= 0.05 and pass_rates[1] >= 0.99
