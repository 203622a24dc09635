"""Vectorised word splitting and hashing over Arrow text columns.

Texts reach Python as Arrow batches of UTF-8 bytes.  The helpers here work on
the column's byte buffer as one numpy array, so that splitting and hashing the
words of thousands of documents costs a few array passes instead of a Python
call per word.  A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # texts handled in one array pass; bounds a task's memory

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # any odd number: it must have an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[_IS_SPACE] = 0
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class Texts(NamedTuple):
    """A run of rows: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a run of texts: text ``i`` has words ``first[i]`` to ``first[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_runs(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Consecutive rows of a binary column, at most ``max_bytes`` together or one long text; null reads as empty."""
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    wide = pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset : column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        end = min(end, n)
        yield Texts(slice(at, end), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def split_words(texts: Texts) -> Words:
    """Word positions of a run of texts; a word never spans two texts."""
    inside = ~_IS_SPACE[texts.data]
    edges = texts.offsets[:-1][texts.offsets[:-1] < len(inside)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = texts.offsets[1:][texts.offsets[1:] > 0] - 1
    stops[last] = inside[last]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.offsets))


def mix(keys: np.ndarray) -> np.ndarray:
    """Spreads 64-bit keys so that any of their bits can choose a bucket."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        for name, factor in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            table = np.full(n, factor, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverses


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same for equal words anywhere."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _weights(max(len(data), CHUNK_BYTES))
    codes = _BYTE_CODES[data]
    codes *= powers[: len(data)]
    return mix(np.add.reduceat(codes, words.starts) * inverses[words.starts])


def hash_prefixes(data: np.ndarray, words: Words, n: int) -> np.ndarray:
    """A hash of the first ``n`` bytes of each word, or of the whole word if it is shorter."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _weights(max(len(data), CHUNK_BYTES))
    codes = np.append(_BYTE_CODES[data] * powers[: len(data)], np.uint64(0))
    spans = np.stack([words.starts, np.minimum(words.starts + n, words.ends)], 1).ravel()
    return mix(np.add.reduceat(codes, spans)[::2] * inverses[words.starts])


def hash_runs(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, by the position of the first."""
    count = len(word_hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    runs = word_hashes[:count].copy()
    for j in range(1, n):
        runs *= np.uint64(_BASE)
        runs += word_hashes[j : j + count]
    return mix(runs)


def lower_ascii(texts: Texts) -> Texts:
    """The same texts with A-Z in lower case and every other byte as it was."""
    data = texts.data
    return texts._replace(data=data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32))
