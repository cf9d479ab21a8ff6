"""NumPy kernels over batches of whole texts, for use inside Spark tasks.

Texts are laid end to end in one byte array with a line feed after each, so a
word never crosses documents.  Hashes are polynomials modulo 2**64 over random
byte values: they depend on content alone and come from prefix sums and a few
array operations instead of a loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20_240_229))
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_CACHE = {}


def powers(base: int, n: int) -> np.ndarray:
    if len(_CACHE.get(base, ())) < n:
        _CACHE[base] = _powers(base, max(n, 1 << 20))
    return _CACHE[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scramble, after which all bits of a hash are equally good."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def laid_out(texts: pa.ChunkedArray | pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, starts of the texts and the end) for runs of rows of about ``max_bytes``; null is empty."""
    row, texts = 0, texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    values = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = np.diff(np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset:values.offset + len(values) + 1])
    ends = np.cumsum(sizes + 1)
    while row < len(values):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        joined = b"\n".join(values[row:stop].to_pylist()) + b"\n"
        yield row, np.frombuffer(joined, dtype=np.uint8), np.concatenate([[0], ends[row:stop] - before])
        row = stop


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word."""
    blank = BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if len(data) and not blank[0]:
        edges = np.concatenate([[0], edges])
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data))[starts])


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` values, by doubling: a run of 2k is two runs of k."""
    if len(values) < length:
        return values[:0]
    done, out, run, size, factor = 0, values[:0], values, 1, BASE
    while done < length:
        if length & size:
            # runs of this size go behind what is already covered
            out = out[:len(run) - done] + run[done:] * np.uint64(pow(BASE, done, 2**64)) if done else run
            done += size
        if done < length:
            run = run[:-size] + run[size:] * np.uint64(factor)
        factor, size = factor * factor % 2**64, size * 2
    return out[:len(values) - length + 1]


def pack_ascending(values: np.ndarray) -> bytes:
    """Ascending integers as differences of as few whole bytes as the largest one takes."""
    steps = np.diff(values, prepend=np.uint64(0))
    width = max(1, (int(steps[1:].max(initial=0)).bit_length() + 7) // 8)
    return int(values[0] if len(values) else 0).to_bytes(8, "little") + bytes([width]) + steps[1:].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_ascending(data: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), dtype=np.uint8)
    if n:
        out[0] = np.frombuffer(data, dtype=np.uint8, count=8)
        out[1:, :data[8]] = np.frombuffer(data, dtype=np.uint8, offset=9).reshape(n - 1, data[8])
    return np.cumsum(out.reshape(-1).view("<u8"), dtype=np.uint64)


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of the maximal runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[0::2], edges[1::2]


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a stretch of ``length`` from one of ``starts``."""
    change = np.zeros(size + 1, dtype=np.int32)
    change[:size] += np.bincount(starts, minlength=size).astype(np.int32)[:size]
    change -= np.bincount(np.minimum(starts + length, size), minlength=size + 1).astype(np.int32)
    return np.cumsum(change[:-1]) > 0
