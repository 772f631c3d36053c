"""Cache encodings so that each distinct word is encoded once rather than at every occurrence.

Byte-level BPE pre-tokenizes text with `SPLIT_PATTERN`, and no token crosses a split. Some splits
can be detected from two adjacent bytes, regardless of context. Splitting at those boundaries gives
roughly word-sized fragments that can be encoded independently and that repeat frequently.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedbook.llm import arrays

# The pre-tokenization pattern used by GPT-2 and vocabularies derived from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
_IS_VISIBLE_ASCII = (_BYTES > 0x20) & (_BYTES < 0x7F)
# The four excluded values are the UTF-8 lead bytes of all non-ASCII whitespace.
_IS_NON_SPACE_LEAD_BYTE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
# Indexed by adjacent byte pair: true where a run of letters ends or a newline follows visible ASCII.
_IS_SPLIT_BOUNDARY = np.outer(_IS_LETTER, (_BYTES < 0x80) & ~_IS_LETTER) | np.outer(
    _IS_VISIBLE_ASCII, _BYTES == ord("\n")
)

_CACHE_BYTES = 48 << 20

Encoder = Callable[[pa.Array], pa.ListArray]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that precede a word. The pattern always splits before these."""
    mask = data == ord(" ")
    mask[:-1] &= _IS_NON_SPACE_LEAD_BYTE[data[1:]]
    mask[-1:] = False
    return mask


def split_into_fragments(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into fragments, returning per-text offsets and the flat array of fragments."""
    offsets, data = arrays.utf8_bytes(texts)
    is_boundary = np.append(word_starts(data), True)
    is_boundary[1:-1] |= _IS_SPLIT_BOUNDARY.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return np.searchsorted(boundaries, offsets), arrays.to_string_array(
        boundaries, data
    )


class FragmentCache:
    """Cache of token IDs by fragment, cleared whenever it exceeds its size limit."""

    def __init__(self):
        self._clear()

    def _clear(self) -> None:
        self._fragments, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _ids_of(self, unique_fragments: pa.Array, encoder: Encoder) -> pa.ListArray:
        if self._fragments.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._clear()
        input_indices = pc.index_in(self._fragments, unique_fragments)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
            new_fragments = unique_fragments.take(misses)
            self._ids = pa.concat_arrays([self._ids, encoder(new_fragments)])
            self._fragments = pa.concat_arrays([self._fragments, new_fragments])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array, encoder: Encoder) -> pa.ListArray:
        """Encode full texts, calling `encoder` only for fragments missing from the cache."""
        text_offsets, fragments = split_into_fragments(texts)
        dict_array = fragments.dictionary_encode()
        offsets, ids = arrays.flatten(
            self._ids_of(dict_array.dictionary, encoder).take(dict_array.indices)
        )
        return arrays.to_list_array(offsets[text_offsets], ids)
