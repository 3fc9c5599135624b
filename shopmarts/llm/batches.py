"""Texts of Arrow batches as flat byte arrays, with hashed words and packed integer columns.

Operators that look at every byte of a corpus work on these arrays inside ``mapInArrow`` tasks:
Spark deals out and shuffles the rows, numpy does the arithmetic of one bounded piece at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
PIECE_ROWS = 512
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_FACTOR = 0x9E3779B97F4A7C15 - 2  # odd, and 3 modulo 8: its powers keep a long period
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_tables: dict[str, np.ndarray] = {}


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES,
           rows: int = PIECE_ROWS) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``limit`` bytes of text and ``rows`` rows; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(total, total[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), start + rows, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column one after the other, and where each text starts (and the end)."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (in place)."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash factor (or of its inverse) modulo 2**64."""
    name = "inverse" if inverse else "power"
    if len(_tables.get(name, ())) < n:
        table = np.full(max(n, PIECE_BYTES + 1), _INVERSE if inverse else _FACTOR, np.uint64)
        table[0] = 1
        _tables[name] = np.cumprod(table)
    return _tables[name][:n]


def byte_values() -> np.ndarray:
    """A fixed 64-bit value for each byte, the same for upper and lower case A-Z."""
    if "bytes" not in _tables:
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        values[65:91] = values[97:123]
        _tables["bytes"] = values
    return _tables["bytes"]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not separators; no run crosses texts."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hashed_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z taken as a-z, and where each text's words start (and the end)."""
    starts, ends = word_spans(data, offsets, separators)
    run = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values()[data] * powers(len(data)), out=run[1:])
    hashes = mix((run[ends] - run[starts]) * powers(len(data) + 1, inverse=True)[starts])
    return hashes, np.searchsorted(starts, offsets)


def concat(blobs: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The packed values of a binary column, one after the other."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in blobs]
    return np.concatenate(parts) if parts else np.empty(0, kind)


def dealt(parts: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows dealt out to parts: a row for each part, with its values of every column packed in order.

    Shuffling packed rows costs a fraction of shuffling one row for each value.
    """
    order = np.argsort(parts.astype(np.uint16) if parts.max(initial=0) < 1 << 16 else parts, kind="stable")
    found, first = np.unique(parts[order], return_index=True)
    cuts = [*first.tolist(), len(order)]
    packed = {name: values[order] for name, values in columns.items()}
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *(pa.array([v[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()) for v in packed.values())],
                                      ["part", *columns])
