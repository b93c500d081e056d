"""Encode whole texts through their distinct pieces.

A text is cut where no token can cross.  Pieces are found and hashed in flat
arrays, and every distinct piece is encoded once per worker.  Texts of any
length are whole; the memory for remembered pieces is bounded by ``REMEMBERED``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tablewright.llm.words import EXACT, span_hashes, text_bytes

#: Distinct pieces that a worker remembers before it starts anew.
REMEMBERED = 500_000
#: Bytes of text that are encoded together (a longer text is encoded alone).
TOGETHER = 2_000_000

#: Finds the pieces of all rows: starts, ends, and for each row the index of its first piece.
Spans = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class PieceEncoder:
    """Turns texts into token ids."""

    def __init__(self, spans: Spans, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        """``encode`` returns the ids of many pieces in one array and the number of ids of each."""
        self._spans, self._encode = spans, encode
        self._forget()

    def _forget(self) -> None:
        self._keys, self._place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._start, self._size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offsets of each text's ids (null: empty)."""
        data, rows = text_bytes(texts)
        starts, ends, at = self._spans(data, rows)
        keys, first, piece = np.unique(span_hashes(data, starts, ends, EXACT), return_index=True, return_inverse=True)
        if len(self._keys) > REMEMBERED:
            self._forget()
        near = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = near < len(self._keys)
        known[inside] = self._keys[near[inside]] == keys[inside]
        if not known.all():
            whole, fresh = data.tobytes(), first[~known]
            new = [whole[a:b].decode() for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist(), strict=True)]
            ids, sizes = self._encode(new)
            place = len(self._size) + np.arange(len(new))
            self._keys, self._place = np.insert(self._keys, near[~known], keys[~known]), np.insert(self._place, near[~known], place)
            self._start = np.concatenate((self._start, len(self._ids) + np.cumsum(sizes) - sizes))
            self._ids, self._size = np.concatenate((self._ids, ids)), np.concatenate((self._size, sizes))
            near = np.searchsorted(self._keys, keys)
        place = self._place[near][piece]
        size = self._size[place]
        end = np.cumsum(size)
        step = np.repeat(self._start[place] - end + size, size)
        return self._ids[step + np.arange(len(step))], np.concatenate((np.zeros(1, np.int64), end))[at]


def encoded_batches(batches: Iterator[pa.RecordBatch], column: int, encoder: PieceEncoder) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the ids of their texts in ``column`` (null: empty) and the offsets of each row's ids."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        start = done = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + TOGETHER, "right")))
            part = batch.slice(start, stop - start)
            yield part, *encoder.texts(part.column(column))
            start, done = stop, int(ends[stop - 1])


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after those of each row."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Token ids of many rows as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))


def packed_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Token ids of many rows as an Arrow column of bytes."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * ids.itemsize).astype(np.int32)), pa.py_buffer(ids.tobytes())])
