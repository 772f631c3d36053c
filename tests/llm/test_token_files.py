import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deedbook.llm import queries
from deedbook.llm.tokens import files
from deedbook.llm.tokens.elias_fano import EliasFano
from deedbook.llm.tokens.pretrained import PretrainedTokenizer
from deedbook.llm.tokens.shard import ShardReader
from deedbook.llm.tokens.vocabulary import resolve_tokenizer_path
from tests.builders import read_table_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_edge_case_documents
from tests.llm.test_bpe import EDGE_CASE_TEXT_STRATEGY


@pytest.fixture(scope="module")
def tokenizer():
    return PretrainedTokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)).map(sorted))
def test_elias_fano_round_trips_sorted_values(values):
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert list(encoded) == encoded.select(0, len(values)).tolist() == values


def test_encoded_offset_size_is_close_to_entropy_bound():
    offsets = np.cumsum(np.random.default_rng(1).integers(0, 2_000, 10_000))
    encoded = EliasFano.encode(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < np.log2(1_000) + 2.5
    for start, stop in (
        (0, 128),
        (127, 129),
        (128, 256),
        (5_000, 10_000),
        (9_999, 10_000),
    ):
        assert encoded.select(start, stop).tolist() == offsets[start:stop].tolist()
    with pytest.raises(ValueError, match="never decrease"):
        EliasFano.encode(offsets[::-1])


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_fragment_encoding_matches_whole_text_encoding(tokenizer, ids_of, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "It's  Two\nLines."
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert PretrainedTokenizer.from_file(path).encode(pa.array([text])).to_pylist() == [
        expected
    ]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, settings, tmp_path, tokenizer, ids_of, end_id
):
    path = tmp_path / "token files"
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        files.write_token_files(
            create_edge_case_documents(spark), str(path), tokenizer, end_id
        )
    assert len(list(path.glob("*.tokens"))) > 2
    # Simulate a partial shard left behind by a task that failed mid-write.
    (path / "shard-000001-lost.tokens").write_bytes(b"half a shard")

    rows = files.read_token_files(spark, str(path)).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert_same_rows(
        actual,
        [(doc_id, [*ids_of(text), end_id]) for doc_id, text, *_ in EDGE_CASE_ROWS],
    )
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        row.doc_id for row in rows[3:]
    )
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()


def test_shard_supports_random_access_without_spark(spark, tmp_path, tokenizer, ids_of):
    texts = [f"text number {n}" * (n % 5) for n in range(700)]
    files.write_token_files(documents(spark, *texts), str(tmp_path), tokenizer, 2)
    (path,) = tmp_path.glob("*.tokens")
    reader = ShardReader(pa.memory_map(str(path)))
    offsets, token_ids = reader.read(513, 514)
    assert (len(reader), reader.doc_ids(513, 514).to_pylist()) == (700, [514])
    assert token_ids.tolist() == [*ids_of(texts[513]), 2]
    assert (
        np.fromfile(path, "<u2")[offsets[0] : offsets[1]].tolist() == token_ids.tolist()
    )
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(pa.BufferReader(path.read_bytes()[:-1]))
    with pytest.raises(Exception, match="already exists"):
        files.write_token_files(documents(spark, "more"), str(tmp_path), tokenizer, 2)


def test_sample_corpus_checksums_match_reference_tokenizer(
    spark, sample_folder, ids_of
):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(sample_folder, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = np.array([*ids_of(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(
        collect_sorted_rows(queries.token_file_contents(spark, sample_folder)), expected
    )
