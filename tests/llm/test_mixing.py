import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from deedbook.llm import mixing
from tests.builders import frame
from tests.compare import get_query_plan, collect_sorted_rows
from tests.llm.corpus import documents, create_edge_case_documents


@pytest.fixture
def skewed(spark):
    """Return 9,000 equal-length documents, skewed by source: 6,000 hot, 2,000 cold, 1,000 null."""
    source_expr = (
        "CASE WHEN id < 6000 THEN 'hot' WHEN id < 8000 THEN 'cold' END AS source"
    )
    return spark.range(9_000).selectExpr(
        "id AS doc_id", "'some text' AS text", source_expr
    )


def test_poisson_tables_match_cdf_even_when_terms_underflow(spark):
    rows = [(str(rate), rate) for rate in (1e-9, 0.5, 5e3)]
    rates_df = frame(spark, rows, "source STRING, rate DOUBLE")
    for source, min_count, cdf in mixing.build_poisson_tables(rates_df).collect():
        rate, expected = float(source), 0
        for count, actual in enumerate(cdf, start=min_count):
            expected += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
            assert actual == pytest.approx(expected, abs=1e-9)
        assert cdf[-1] == 1


def test_source_shares_match_weights_with_poisson_copy_counts(spark, skewed):
    weights = mixing.fixed_weights({"hot": 1, "cold": 1, None: 1, "absent": 5})
    rows = mixing.mix_sources(skewed, weights, epochs=2).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        dict.fromkeys(["hot", "cold", None], 6_000), rel=0.05
    )
    copy_histogram = Counter(
        Counter(row.doc_id for row in rows if row.source == "hot").values()
    )
    for count in (1, 2, 3):
        assert copy_histogram[count] / 6_000 == pytest.approx(
            1 / math.e / math.factorial(count), abs=0.02
        )


def test_ordering_is_global_and_depends_only_on_seed(spark, skewed, settings):
    def collect_mixed_rows(docs, seed: int) -> list:
        return mixing.mix_sources(docs, mixing.tempered_weights(), seed=seed).collect()

    baseline = collect_mixed_rows(skewed, 1)
    assert [row.position for row in baseline] == sorted(
        row.position for row in baseline
    )
    assert len({row.source for row in baseline[:50]}) == 3
    with settings(
        {"spark.sql.shuffle.partitions": 13, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert collect_mixed_rows(skewed.repartition(5), 1) == baseline
    assert collect_mixed_rows(skewed, 2) != baseline


def test_temperature_flattens_source_distribution(skewed):
    rates_df = mixing.compute_sampling_rates(
        skewed.where("doc_id >= 4000"), mixing.tempered_weights(2)
    )
    expected_weights = {"hot": 2**0.5, "cold": 2**0.5, None: 1}
    expected_shares = {
        source: weight / sum(expected_weights.values())
        for source, weight in expected_weights.items()
    }
    assert dict(collect_sorted_rows(rates_df, "source", "share")) == pytest.approx(
        expected_shares
    )


def test_preserves_edge_case_rows_without_python_udfs(spark):
    docs = create_edge_case_documents(spark)
    mixed_df = mixing.mix_sources(
        docs, mixing.tempered_weights(1), epochs=12, numbered=False
    )
    assert mixed_df.columns == docs.columns and set(
        collect_sorted_rows(mixed_df.distinct())
    ) == set(collect_sorted_rows(docs))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(mixed_df, "simple"))


def test_copy_numbers_overwrite_existing_copy_column(spark):
    docs = documents(spark, "text").withColumn("copy", lit("extra"))
    copy_numbers = [
        row.copy for row in mixing.mix_sources(docs, lit(1), epochs=30).collect()
    ]
    assert (
        sorted(copy_numbers) == list(range(1, len(copy_numbers) + 1))
        and len(copy_numbers) > 10
    )


def test_drops_unlisted_sources_and_rejects_empty_mixture(skewed):
    cold_only_df = mixing.mix_sources(
        skewed, mixing.fixed_weights({"cold": 1}), epochs=0.1
    )
    assert collect_sorted_rows(cold_only_df.select("source").distinct()) == [("cold",)]
    with pytest.raises(ValueError, match="positive weight"):
        mixing.mix_sources(skewed, mixing.fixed_weights({"mistyped": 1}))
