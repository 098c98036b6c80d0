"""Words of many texts at once: positions and hashes computed over one byte buffer.

Tasks receive texts as Arrow columns, whose UTF-8 bytes already lie in one
buffer. The functions here find every word of a batch and hash it with a few
array operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; the arrays for it take about 40 times as much.
BLOCK_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_classes(separators: bytes) -> np.ndarray:
    """Class table for :func:`split`: 0 for the given bytes, 1 for all others."""
    table = np.ones(256, np.uint8)
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


# ASCII white space only: space, tab, newline, vertical tab, form feed, return.
WHITE_SPACE = byte_classes(b"\x20\x09\x0a\x0b\x0c\x0d")
# Everything in ASCII that is neither a digit nor a letter.
NOT_ALPHANUMERIC = byte_classes(bytes(
    b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha())))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased and everything else unchanged."""
    return _LOWER[data]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document bounds of a text column; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of documents of about ``most_bytes`` bytes.

    Yields (first row, end row, bytes, bounds). A longer document is a block
    of its own.
    """
    data, bounds = text_buffer(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most_bytes, "right")) - 1)
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def split(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes of one non-zero class, never across documents.

    Returns the start and end of each run and, for each document, the index
    of its first run (one more entry than documents).
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    kind = classes[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    full = kind[cuts[:-1]] > 0
    starts, ends = cuts[:-1][full], cuts[1:][full]
    return starts, ends, np.searchsorted(starts, bounds)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least n of each."""
    global _UP, _DOWN
    if len(_UP) < n:
        size = max(n, 2 * len(_UP))
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _UP, _DOWN = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, b)])) for b in (_BASE, inverse))
    return _UP, _DOWN


_UP = _DOWN = np.ones(1, np.uint64)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run values[start:end]; values are bytes or hashes.

    Equal runs have equal hashes wherever they lie: the hash is the difference
    of two prefix sums, shifted back by the run's start.
    """
    up, down = _powers(len(values) + 1)
    terms = _BYTE_VALUES[values] if values.dtype == np.uint8 else values
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(terms * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        done += step
    return out
