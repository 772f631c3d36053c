import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from deedbook.llm import queries
from deedbook.llm.tokens import bpe, fragments
from deedbook.llm.tokens.splitting import split_into_pieces
from deedbook.llm.tokens.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.builders import read_table_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_edge_case_documents, generate_text

TEXT_FRAGMENTS = (
    "the",
    "ing",
    "a",
    "aaa",
    "'",
    "s",
    "'ll",
    "7",
    "²",
    ".",
    "!",
    "é",
    "語",
    "\U0001f600",
)
WHITESPACE_CHARS = (
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS + WHITESPACE_CHARS), max_size=25
).map("".join)


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=fragments.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(resolve_tokenizer_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    return build_tiktoken_encoding(vocabulary)


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_encoding_matches_tiktoken(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=30),
)
def test_encoding_with_arbitrary_ranks_matches_tiktoken(tokens, text):
    ranked_tokens = [bytes([value]) for value in range(256)] + [
        token.encode() for token in tokens
    ]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(ranked_tokens)})
    expected = build_tiktoken_encoding(vocabulary).encode_ordinary(text)
    assert vocabulary.encode(pa.array([text])).to_pylist() == [expected]


@pytest.mark.parametrize(
    ("category", "member"), [(r"\p{L}", "a"), (r"\p{N}", "7"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken_for_all_code_points(category, member):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "test", pat_str=category, mergeable_ranks=ranks, special_tokens={}
    )
    expected = set(encoding.decode(encoding.encode_ordinary("".join(characters))))
    actual = {char for char in characters if len(split_into_pieces(member + char)) == 1}
    assert not actual ^ expected


def test_recent_unicode_letters_split_like_tiktoken(vocabulary, library):
    texts = ["\U000323b0's", "a\ua7ce'll do", " \U00011de0't"]
    assert vocabulary.encode(
        pa.array(texts)
    ).to_pylist() == library.encode_ordinary_batch(texts)


def test_extending_by_one_byte_only_appends_one_table_entry(vocabulary, library):
    word = "antidisestablishmentarianism"
    table = [b""]
    for length in range(1, len(word) + 1):
        previous_table = list(table)
        vocabulary.extend(table, word[:length].encode())
        assert table[:-1] == previous_table
        assert vocabulary.read_back(table) == library.encode_ordinary(word[:length])


@settings(deadline=None, max_examples=300)
@given(*[EDGE_CASE_TEXT_STRATEGY] * 4)
def test_splice_matches_reencoding_edited_text(
    vocabulary, library, prefix, old, new, suffix
):
    ids = np.array(library.encode_ordinary(prefix + old + suffix), np.int32)
    edited_ids = vocabulary.splice(ids, len(prefix), len(prefix + old), new)
    assert edited_ids.tolist() == library.encode_ordinary(prefix + new + suffix)


def test_full_cache_does_not_affect_encoding(vocabulary, library, monkeypatch):
    monkeypatch.setattr(fragments, "_CACHE_BYTES", 2_000)
    for text in (generate_text(seed, 60, vocabulary=200) for seed in range(9)):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            library.encode_ordinary(text)
        ]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    docs = create_edge_case_documents(spark)
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = [
        (doc_id, library.encode_ordinary(text), text.encode()) for doc_id, text in texts
    ]
    assert_same_rows(bpe.round_trip(docs, vocabulary).collect(), expected)
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert_same_rows(
        decoded.collect(), [(doc_id, text.encode()) for doc_id, text in texts]
    )


def test_apply_edits_appends_replaces_and_deletes(spark, vocabulary, library):
    ids = library.encode_ordinary("a naïve think")
    edits = spark.createDataFrame(
        [
            (1, ids, None, None, "ing"),
            (2, ids, 2, 7, "b"),
            (3, ids, 1, 99, None),
            (4, None, 0, 0, "x"),
        ],
        "doc_id BIGINT, ids ARRAY<INT>, start BIGINT, end BIGINT, replacement STRING",
    )
    expected = map(library.encode_ordinary, ["a naïve thinking", "a b think", "a", "x"])
    assert_same_rows(
        bpe.apply_edits(edits, vocabulary).collect(), enumerate(expected, start=1)
    )


@pytest.mark.parametrize("unknown", [-1, 50_256])
def test_decode_rejects_unknown_token_id(vocabulary, unknown):
    with pytest.raises(ValueError, match=f"no token has the ID {unknown}"):
        vocabulary.decode(pa.array([[5, unknown]]))


def test_sample_corpus_digests_match_tiktoken(spark, sample_folder, library):
    expected = []
    for row in read_table_rows(sample_folder, "documents"):
        ids = library.encode_ordinary(row["text"])
        texts = ",".join(map(str, ids)), row["text"]
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(
        collect_sorted_rows(queries.bpe_round_trip(spark, sample_folder)), expected
    )
