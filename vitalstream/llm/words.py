"""Words of many texts as 64-bit hashes, computed on whole Arrow columns.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. Two different words share a hash about once in 2**60 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PIECE = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEPS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits can be used as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and where each row begins; nulls are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return text[starts[0] : starts[-1]], starts - starts[0]


def slices(column: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``most`` bytes each; a longer row is alone."""
    _, starts = utf8(column)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + most, side="right")) - 1)
        yield begin, end
        begin = end


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if size not in _STEPS:
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        made = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps))
        _STEPS.clear()
        _STEPS[size] = (made[0], made[1])
    return _STEPS[size]


def word_spans(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word in bytes, and the first word of each row."""
    solid = np.zeros(len(text) + 2, dtype=bool)
    np.logical_not(_SPACE[text], out=solid[1:-1])
    begins, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(text))]
    begins[edges] |= solid[1:-1][edges]
    ends[edges - 1] |= solid[1:-1][edges - 1]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, starts)


def hash_words(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the first word of each row (with the word count last)."""
    begins, ends, rows = word_spans(text, starts)
    out = np.empty(len(begins), dtype=np.uint64)
    word = 0
    while word < len(begins):
        base = begins[word]
        last = max(word + 1, int(np.searchsorted(ends, base + _PIECE, side="right")))
        piece = text[base : ends[last - 1]]
        powers, inverses = _powers(max(_PIECE, 1 << int(len(piece)).bit_length()) if len(piece) > _PIECE else _PIECE)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_CODES[piece] * powers[: len(piece)], out=sums[1:])
        at, to = begins[word:last] - base, ends[word:last] - base
        out[word:last] = mix((sums[to] - sums[at]) * inverses[at])
        word = last
    return out, rows


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; row borders are ignored."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out *= _BASE
        out += words[k : k + count]
    return mix(out)


def within_rows(rows: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` words: does it lie in one row?"""
    count = max(0, int(rows[-1]) - size + 1)
    inside = np.ones(count, dtype=bool)
    for shift in range(1, size):
        cuts = rows[1:-1] - shift
        inside[cuts[(cuts >= 0) & (cuts < count)]] = False
    return inside


def hash_spans(words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each begin up to its end, whatever the length."""
    size = 1 << max(len(words) + 1, _PIECE).bit_length()
    powers, inverses = _powers(_PIECE if len(words) <= _PIECE else size)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers[: len(words)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverses[np.minimum(begins, len(inverses) - 1)] + (ends - begins).astype(np.uint64))
