"""Words and word shingles of whole Arrow text columns as flat numpy arrays.

A word is a run of characters other than the ASCII blanks (space, tab to
carriage return); letters A-Z count as a-z.  Each word becomes a 64-bit hash
that is the same in every process, so hashes can be shuffled and joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the scratch memory for texts of any length.
BLOCK = 1 << 20

#: Which bytes are ASCII blanks.
BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True
_BYTE = np.random.Generator(np.random.PCG64(20240607)).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: The numbers of the bytes in exact hashes.
EXACT = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]  # capitals hash as small letters
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit of the input."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, BLOCK + 1)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverse = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverse


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word."""
    word = ~BLANK[data]
    first = np.zeros(len(data) + 1, bool)
    first[rows] = True
    starts = np.flatnonzero(word & (first[:-1] | ~np.concatenate(([False], word[:-1]))))
    ends = np.flatnonzero(word & (first[1:] | ~np.concatenate((word[1:], [False])))) + 1
    return starts, ends, np.searchsorted(starts, rows)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = _BYTE) -> np.ndarray:
    """64-bit hashes of the byte spans, which are in order and do not overlap.

    ``letters`` gives each byte's number: by default capitals equal small letters.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        power, inverse = _tables(int(ends[j - 1] - low) + 1)
        part = data[low : ends[j - 1]]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letters[part] * power[: len(part)], dtype=np.uint64)))
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))
        i = j
    return out


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and for each row the index of its first word."""
    data, rows = text_bytes(texts)
    starts, ends, at = word_spans(data, rows)
    return span_hashes(data, starts, ends), at


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each row the sorted distinct hashes of its ``width``-word shingles.

    A row with fewer words has its whole word sequence as the one shingle; a
    row without words (or null) has an empty set.
    """
    words, at = word_hashes(texts)
    joined = words.copy()
    for k in range(1, width):
        joined[: len(words) - k] = mix(joined[: len(words) - k] * np.uint64(_BASE) + words[k:])
    sets = []
    for a, b in zip(at[:-1], at[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(joined[a : b - width + 1]))
        elif b > a:
            whole = words[a : a + 1]
            for k in range(a + 1, b):
                whole = mix(whole * np.uint64(_BASE) + words[k])
            sets.append(mix(whole + np.uint64(b - a)))
        else:
            sets.append(words[:0])
    return sets
