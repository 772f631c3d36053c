"""Elias-Fano coding of a non-decreasing sequence, with random access.

For n values below u, the low log2(u / n) bits of each value are stored verbatim. The remaining
high part h is stored by setting bit h + i of a bit vector, where i is the value's index. This takes
about 2 + log2(u / n) bits per value. The position of every 128th set bit is sampled, so a select
query (finding the i-th set bit) scans only a short range of the vector.
"""

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_STEP = 128
# Header fields: value count, bit width of the low parts, bit vector length in bytes.
_HEADER = struct.Struct("<IBI")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return unpacked[start % 8 :][: stop - start]


@dataclass(frozen=True)
class EliasFano:
    count: int
    width: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode fewer than 2^30 unsigned 64-bit values."""
        values = np.asarray(values, np.uint64)
        if len(values) >= 1 << 30 or np.any(values[1:] < values[:-1]):
            raise ValueError("expected fewer than 2^30 values that never decrease")
        mean_gap = int(values[-1]) // len(values) if len(values) else 0
        width = max(mean_gap.bit_length() - 1, 0)
        lows = (values[:, None] >> np.arange(width, dtype=np.uint64)) & 1
        set_bits = (values >> width).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(set_bits.max(initial=-1) + 1, bool)
        highs[set_bits] = True
        packed = (
            np.packbits(bits.ravel(), bitorder="little") for bits in (lows, highs)
        )
        return cls(len(values), width, set_bits[::_SAMPLE_STEP].astype("<u4"), *packed)

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.width, len(self.highs))
        return (
            header + self.samples.tobytes() + self.lows.tobytes() + self.highs.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, width, high_bytes = _HEADER.unpack_from(data)
        samples = np.frombuffer(data, "<u4", -(-count // _SAMPLE_STEP), _HEADER.size)
        bits = np.frombuffer(data, np.uint8, offset=_HEADER.size + samples.nbytes)
        return cls(count, width, samples, *np.split(bits, [len(bits) - high_bytes]))

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices [`start`, `stop`)."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start} to {stop} of {self.count} values")
        if start == stop:
            return np.zeros(0, np.uint64)
        start_sample, skip = divmod(start, _SAMPLE_STEP)
        stop_sample = -(-stop // _SAMPLE_STEP)
        begin = int(self.samples[start_sample])
        end = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_bits = (
            begin
            + np.flatnonzero(_unpack_bits(self.highs, begin, end))[skip:][
                : stop - start
            ]
        )
        highs = (set_bits - np.arange(start, stop)).astype(np.uint64)
        lows = _unpack_bits(self.lows, start * self.width, stop * self.width).astype(
            np.uint64
        )
        lows = lows.reshape(stop - start, self.width) << np.arange(
            self.width, dtype=np.uint64
        )
        return highs << self.width | lows.sum(1)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])
