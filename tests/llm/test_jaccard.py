import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedbook.llm import arrays
from deedbook.llm.jaccard import candidates, cliques, tiles
from deedbook.llm.jaccard.cells import partition_into_cells
from deedbook.llm.jaccard.join import drop_near_duplicates, jaccard_join
from deedbook.llm.jaccard.shingles import SimilarityConfig
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)


def compute_brute_force_matches(
    rows, similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    shingle_sets = [extract_shingles(text) for _, text, *_ in rows]
    neighbours = [
        {
            n
            for n, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= similarity.percent * len(a | b)
        }
        for a in shingle_sets
    ]
    results = []
    for row_index, (doc_id, *_) in enumerate(rows):
        component = {row_index}
        while frontier := set().union(*(neighbours[n] for n in component)) - component:
            component |= frontier
        min_doc_id = min({rows[n][0] for n in component} - {None}, default=None)
        results.append(
            (
                doc_id,
                len(shingle_sets[row_index]),
                min_doc_id,
                len(neighbours[row_index] - {row_index}),
            )
        )
    return results


def generate_near_duplicate_texts(seed: int) -> list[str]:
    """Generate near-duplicates by randomly editing earlier texts, many of which share a passage."""
    rng = random.Random(seed)
    shared_passage = generate_text(-1, 30).split()
    texts = [
        generate_text(n, size).split()
        for n, size in enumerate((3, 6, 12, 40, 40, 90, 90, 300))
    ]
    texts += [words + shared_passage for words in texts]
    for _ in range(260):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(4)] = rng.choices(
                "uvw", k=rng.randrange(4)
            )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    ("similarity", "strip_sets"),
    [(SimilarityConfig(), 4), (SimilarityConfig(words=2, percent=55), 128)],
)
def test_groups_and_link_counts_match_brute_force(
    spark, as_if_large, similarity, strip_sets
):
    texts = generate_near_duplicate_texts(strip_sets)
    result_df = jaccard_join(
        documents(spark, *texts).repartition(4), similarity, strip_sets
    )
    assert_same_rows(
        result_df.collect(),
        compute_brute_force_matches(list(enumerate(texts, start=1)), similarity),
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def build_text(word_count: int) -> str:
        return " ".join(f"w{n}" for n in range(word_count))

    docs = documents(spark, *map(build_text, (104, 84, 68, 55)))
    expected = [(1, 100, 1, 1), (2, 80, 1, 2), (3, 64, 1, 1), (4, 51, 4, 0)]
    assert collect_sorted_rows(jaccard_join(docs)) == expected


def test_edge_case_rows_match_brute_force(spark):
    assert_same_rows(
        jaccard_join(create_edge_case_documents(spark)).collect(),
        compute_brute_force_matches(EDGE_CASE_ROWS),
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = create_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [1, 2, 3, 4, 6, 7, 8, 9, 9, None, None, -(2**63)]
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id"),
        [(doc_id,) for doc_id in expected],
    )


def test_shared_boilerplate_does_not_create_candidates(spark):
    texts = [
        f"{generate_text(seed, 400)} {generate_text(-1000, 40)}" for seed in range(50)
    ]
    summaries_df = candidates.summarise_documents(
        documents(spark, *texts, texts[0] + " more"), SimilarityConfig()
    )
    candidates_df = candidates.filter_candidates(
        candidates.deduplicate_sets(summaries_df), summaries_df
    )
    assert collect_sorted_rows(candidates_df, "first.doc_id") == [(1,), (51,)]


def find_candidate_pairs(docs):
    summaries_df = candidates.summarise_documents(docs, SimilarityConfig())
    candidates_df = candidates.filter_candidates(
        candidates.deduplicate_sets(summaries_df), summaries_df
    )
    return candidates.with_shingles(candidates_df, docs, SimilarityConfig())


def test_many_near_duplicates_are_partitioned_into_few_cells(spark):
    rng = random.Random(1)
    words = generate_text(1, 150).split()
    texts = [
        " ".join("x" if rng.random() < 0.02 else w for w in words) for _ in range(600)
    ]
    cells = partition_into_cells(
        find_candidate_pairs(documents(spark, *texts)), SimilarityConfig()
    )
    assert cells.members.count() > 450 and cells.pairs.count() <= 10


def test_large_clique_is_linked_without_tile_comparisons(spark):
    text = generate_text(1, 60)
    sets_df = find_candidate_pairs(
        documents(spark, *(f"{text} visitor {n}" for n in range(3_000)))
    )
    cells = partition_into_cells(sets_df, SimilarityConfig())
    clique_members = cliques.find_cliques(
        sets_df, cells, SimilarityConfig(), tiles.SETS_PER_STRIP
    )
    assert (
        collect_sorted_rows(cliques.clique_links(clique_members), "links")
        == [(2_999,)] * 3_000
    )
    remaining_cells = cliques.isolate_cliques(cells, clique_members)
    assert tiles.compare_in_tiles(
        sets_df, remaining_cells, SimilarityConfig(), tiles.SETS_PER_STRIP
    ).isEmpty()


def test_near_duplicates_around_clique_boundary_match_brute_force(spark):
    words = [f"w{n}" for n in range(112)]
    texts = [" ".join([*words, f"visitor{n}"]) for n in range(150)] * 2
    for edit_size in range(1, 28):
        texts += [" ".join(words[edit_size:]), " ".join(words[:-edit_size])]
        texts.append(" ".join(words + [f"x{edit_size}-{n}" for n in range(edit_size)]))
    result_df = jaccard_join(documents(spark, *texts), strip_sets=32)
    assert_same_rows(
        result_df.collect(),
        compute_brute_force_matches(list(enumerate(texts, start=1))),
    )


@given(*[st.sets(st.integers(-300, 300), min_size=1)] * 2)
def test_bitmap_upper_bound_never_underestimates_overlap(left, right):
    sizes = np.array([len(left), len(right)])
    signatures = tiles.build_bitmap_signatures(
        arrays.lengths_to_offsets(sizes), np.array([*left, *right])
    )
    assert tiles.overlap_upper_bounds(signatures, sizes, 0, np.array([1]))[0] >= len(
        left & right
    )


def test_bitmaps_prune_unrelated_sets_of_equal_size():
    sizes = np.full(50, 200)
    shingles = arrays.window_hashes(np.arange(10_000), 1)
    signatures = tiles.build_bitmap_signatures(
        arrays.lengths_to_offsets(sizes), shingles
    )
    bounds = tiles.overlap_upper_bounds(signatures, sizes, 0, np.arange(1, 50))
    assert not SimilarityConfig().links(bounds, 200, 200).any()


@pytest.mark.parametrize(("is_diagonal", "links"), [(True, [1, 1]), (False, [])])
def test_tile_with_empty_right_strip_is_self_compared_only_on_diagonal(
    is_diagonal, links
):
    row = {"is_diagonal": is_diagonal, "is_right": False, "copies": 1}
    tile = pa.Table.from_pylist(
        [{**row, "set_id": n, "shingles": [*range(n)]} for n in (9, 10)]
    )
    assert tiles._compare_tile(tile, SimilarityConfig())["links"].to_pylist() == links
