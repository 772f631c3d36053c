"""Convert texts to sorted sets of shingle hashes, and derive bounds from a Jaccard threshold."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import call_function, floor, lit, log

from deedbook.llm import arrays


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `words`-word shingles is >= `percent`%."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and percent must be from 1 to 100"
            )

    def links(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size):
        """Return the minimum overlap with any matching set, which is also that set's minimum size."""
        return (self.percent * size + 99) // 100

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length within which matching sets overlap, under any global order."""
        return size - call_function("div", self.percent * size + 99, lit(100)) + 1

    def band(self, size: Column) -> Column:
        """Bucket sizes into bands wide enough that matching sets are at most one band apart."""
        return floor(log(size) / math.log(100.01 / self.percent)).cast("int")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles.

    ASCII letters are lower-cased, and words are split on ASCII whitespace. A text with fewer than
    `width` words yields one shingle, and a text without words yields none.
    """
    words = arrays.Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingles = arrays.window_hashes(word_hashes, width)
    sets = []
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if end - start >= width:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(
                doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
            )
        else:
            sets.append(
                arrays.window_hashes(word_hashes[start:end], max(end - start, 1))
            )
    return sets


def set_key(shingles: np.ndarray) -> bytes | None:
    """Return a 128-bit fingerprint of the set, or None for the empty set, which matches nothing."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return arrays.to_list_array(
        arrays.lengths_to_offsets(list(map(len, sets))), np.concatenate(sets)
    )
