"""Binary file format for a shard of token IDs.

    token IDs of all documents | boundaries | doc_ids | footer

Token IDs are 2- or 4-byte little-endian unsigned integers starting at offset 0, so a trainer can
memory-map them directly. Document boundaries are Elias-Fano coded, as are the ascending doc_ids,
which are stored as deltas from the first doc_id. Documents with a null doc_id come first.
"""

import struct

import numpy as np
import pyarrow as pa

from deedbook.llm import arrays
from deedbook.llm.tokens.elias_fano import EliasFano

_MAGIC = b"TOKEF\x00\x00\x01"
# Footer fields: first doc_id, byte sizes of one token ID, the boundaries and the doc_ids, magic.
_FOOTER = struct.Struct("<qBQQ8s")


class ShardWriter:
    """Streams token IDs to a file, keeping only each document's length and doc_id in memory."""

    def __init__(self, file: pa.NativeFile, max_token_id: int):
        self._file = file
        self._id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._lengths = [np.zeros(0, np.int64)]
        self._doc_ids = [np.zeros(0, np.int64)]

    def add(self, doc_ids: pa.Array, offsets: np.ndarray, ids: np.ndarray) -> None:
        self._file.write(ids.astype(self._id_type).tobytes())
        self._lengths.append(np.diff(offsets))
        self._doc_ids.append(np.array(doc_ids.drop_null(), np.int64, copy=True))

    def finish(self) -> tuple[int, int]:
        """Write the index and footer, and return the document count and token count."""
        offsets = arrays.lengths_to_offsets(np.concatenate(self._lengths))
        doc_ids = np.concatenate(self._doc_ids)
        first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
        boundaries = EliasFano.encode(offsets).to_bytes()
        deltas = EliasFano.encode((doc_ids - first_doc_id).view(np.uint64)).to_bytes()
        sizes = self._id_type.itemsize, len(boundaries), len(deltas)
        self._file.write(
            boundaries + deltas + _FOOTER.pack(first_doc_id, *sizes, _MAGIC)
        )
        return len(offsets) - 1, int(offsets[-1])


class ShardReader:
    """Random access to the documents of a shard. Only the compressed index is kept in memory."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = max(file.size() - _FOOTER.size, 0)
        footer = file.read_at(_FOOTER.size, footer_offset)
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a complete shard of token IDs")
        self._first, id_bytes, boundary_bytes, doc_id_bytes, _ = _FOOTER.unpack(footer)
        index_bytes = boundary_bytes + doc_id_bytes
        index = file.read_at(index_bytes, footer_offset - index_bytes)
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")
        self.boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self._distances = EliasFano.from_bytes(index[boundary_bytes:])

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        null_count = len(self) - len(self._distances)
        deltas = self._distances.select(
            max(start - null_count, 0), max(stop - null_count, 0)
        )
        non_null_ids = pa.array(deltas.view(np.int64) + self._first)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(non_null_ids), pa.int64()), non_null_ids]
        )

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard-relative offsets and the token IDs of documents [`start`, `stop`)."""
        offsets = self.boundaries.select(start, stop + 1).astype(np.int64)
        begin, end = offsets[[0, -1]] * self._id_type.itemsize
        return offsets, np.frombuffer(
            self._file.read_at(end - begin, begin), self._id_type
        )
