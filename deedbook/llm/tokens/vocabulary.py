"""A byte-level BPE vocabulary that encodes using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of that pair's bytes (Berglund and van der Merwe 2023). So of all the tokens a prefix ends with,
exactly one is compatible with the last token of the preceding prefix. The table of these last
tokens gives the encoding of every prefix, is built in linear time, and stays valid when bytes are
appended.
"""

import base64
import os
from collections.abc import Mapping
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa

from deedbook.llm import arrays
from deedbook.llm.tokens.fragments import FragmentCache, word_starts
from deedbook.llm.tokens.splitting import split_into_pieces

_NO_RANK = 1 << 31
_PAIR_CACHE_SIZE = 1 << 18


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of `file_name` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def _is_compatible_pair(
    ranks: Mapping[bytes, int], first: bytes, second: bytes
) -> bool:
    """Check whether BPE encodes `first + second` as those same tokens. `first` may be empty."""
    data = first + second
    parts = [data[i : i + 1] for i in range(len(data))]
    pair_ranks = [ranks.get(data[i : i + 2], _NO_RANK) for i in range(len(data) - 1)]
    while (min_rank := min(pair_ranks, default=_NO_RANK)) != _NO_RANK:
        i = pair_ranks.index(min_rank)
        parts[i] += parts.pop(i + 1)
        del pair_ranks[i]
        for j in range(max(i - 1, 0), min(i + 1, len(pair_ranks))):
            pair_ranks[j] = ranks.get(parts[j] + parts[j + 1], _NO_RANK)
    return parts == ([first, second] if first else [second])


class Vocabulary:
    """Tokens and their ranks. A token's rank is its ID, and lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self._longest = max(map(len, ranks))
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_compatible_pair, self.ranks)
        )
        self._cache = FragmentCache()

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a file in `.tiktoken` format: one base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def __reduce__(self):
        return Vocabulary, (self.ranks,)

    def extend(self, last_tokens: list[bytes], piece: bytes) -> None:
        """Extend a prefix's table to all of `piece`. Entry n is the last token of `piece[:n]`."""
        ranks, can_follow = self.ranks, self._can_follow
        for end in range(len(last_tokens), len(piece) + 1):
            for start in range(max(end - self._longest, 0), end):
                token = piece[start:end]
                # One token is always compatible, so the single-byte fallback needs no check.
                if token in ranks and (
                    start == end - 1 or can_follow(last_tokens[start], token)
                ):
                    last_tokens.append(token)
                    break

    def read_back(self, last_tokens: list[bytes]) -> list[int]:
        """Backtrack through the table and return the token IDs of its longest prefix."""
        ids, end = [], len(last_tokens) - 1
        while end:
            ids.append(self.ranks[last_tokens[end]])
            end -= len(last_tokens[end])
        return ids[::-1]

    def _encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Encode pieces in sorted order, reusing the table entries of common prefixes."""
        ids_by_piece = {}
        last_tokens = [b""]
        previous = b""
        for piece in sorted(pieces):
            if piece in self.ranks:
                ids_by_piece[piece] = [self.ranks[piece]]
                continue
            prefix_len = 0
            max_prefix_len = min(len(piece), len(previous))
            while (
                prefix_len < max_prefix_len
                and piece[prefix_len] == previous[prefix_len]
            ):
                prefix_len += 1
            del last_tokens[prefix_len + 1 :]
            self.extend(last_tokens, piece)
            ids_by_piece[piece], previous = self.read_back(last_tokens), piece
        return [ids_by_piece[piece] for piece in pieces]

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        piece_lists = pa.array(
            map(split_into_pieces, fragments.to_numpy(False)), pa.list_(pa.binary())
        )
        pieces = piece_lists.values.dictionary_encode()
        ids = pa.array(
            self._encode_pieces(pieces.dictionary.to_pylist()), pa.list_(pa.int32())
        )
        offsets, values = arrays.flatten(ids.take(pieces.indices))
        return arrays.to_list_array(offsets[piece_lists.offsets], values)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts, self._encode_fragments)

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    def _bytes_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        if tokens.null_count:
            raise ValueError(
                f"no token has the ID {ids[tokens.is_null().index(True).as_py()]}"
            )
        return arrays.utf8_bytes(tokens)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        list_offsets, ids = arrays.flatten(id_lists)
        byte_offsets, data = self._bytes_of(ids)
        return arrays.to_string_array(byte_offsets[list_offsets], data, pa.binary())

    def splice(
        self, ids: np.ndarray, start: int, end: int, replacement: str
    ) -> np.ndarray:
        """Return the token IDs after replacing code points [`start`, `end`), clamped to the text.

        Only the words affected by the edit are re-encoded.
        """
        offsets, data = self._bytes_of(ids)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        start, end = char_offsets.take([start, max(start, end)], mode="clip")
        word_offsets = np.flatnonzero(word_starts(data))
        left = word_offsets[word_offsets + 1 < start].max(initial=0)
        right = word_offsets[word_offsets >= end].min(initial=len(data))
        window = (
            data[left:start].tobytes()
            + replacement.encode()
            + data[end:right].tobytes()
        )
        token_start, token_stop = np.searchsorted(offsets, [left, right])
        window_ids = self.encode(pa.array([window], pa.string())).values.to_numpy()
        return np.concatenate([ids[:token_start], window_ids, ids[token_stop:]])
