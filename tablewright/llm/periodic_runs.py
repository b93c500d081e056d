"""Find stretches of words that repeat with a period.

A dictionary of basic factors numbers all stretches of one length, for each
power of two: a stretch of twice the length is the pair of its halves' numbers.
The next place of the same stretch, at most its length away, proposes a period.
Within a run these places form arithmetic progressions: neighbouring words
propose the same period, and joined they extend to the whole run.

Only stretches that occur again in their document go on to the next length, so
texts without repetition cost little more than the numbering of their words.
Many documents are searched at once in flat arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import EXACT, mix, span_hashes, text_bytes, word_spans

#: Fewest words, and fewest periods, of a run.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Bytes of text searched together (a longer text is searched alone).
TOGETHER = 4_000_000
#: Length of the shortest stretches that propose periods: two of them at the longest period fit every run.
FIRST = 16


def _numbered(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places whose key occurs again, ordered by key and place, and the number of their key."""
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    new = np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))
    number = np.cumsum(new) - 1
    again = np.bincount(number, minlength=1)[number] > 1 if len(keys) else new
    return at[again], number[again]


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in the order of start and period.

    ``words`` holds the hashes of all documents' words, ``first`` the index of
    each document's first word.  Starts count from the first document on.
    """
    sizes = np.diff(np.append(first, len(words)))
    doc = np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)
    at, number = _numbered(mix(words + mix(doc + np.uint64(1))), np.arange(len(words)))
    name = np.full(len(words), -1)
    name[at] = number
    length, found = 1, [np.zeros((3, 0), np.int64)]
    while len(at):
        if length >= FIRST:
            gap = at[1:] - at[:-1]
            near = (number[1:] == number[:-1]) & (gap <= length) & (gap > (length // 2 if length > FIRST else 0))
            place, period = at[:-1][near], gap[near]
            order = np.argsort(place)
            place, period = place[order], period[order]
            new = np.flatnonzero(np.concatenate((np.ones(min(1, len(place)), bool), (np.diff(place) != 1) | (np.diff(period) != 0))))
            last = np.append(new[1:], len(place))[: len(new)] - 1
            found.append(np.array([place[new], place[last] - place[new] + period[new] + length, period[new]]))
        at = np.sort(at)
        both = at[at + length < len(words)]
        both = both[name[both + length] >= 0]
        pairs = name[both] << 32 | name[both + length]
        name[at] = -1
        at, number = _numbered(pairs, both)
        name[at] = number
        length *= 2
    start, size, period = np.concatenate(found, axis=1)
    whole = np.flatnonzero(size >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
    whole = whole[np.lexsort((period[whole], start[whole]))]
    return start[whole], size[whole], period[whole]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, rows: np.ndarray, doc: np.ndarray) -> pa.Array:
    """Each document's kept words joined by one space."""
    places = np.flatnonzero(kept)
    more = places[:-1][doc[places[:-1]] == doc[places[1:]]]  # followed by another word: the byte after it is a blank
    data = data.copy()
    data[ends[more]] = 32
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[places]] += 1
    inside[ends[places]] -= 1
    taken = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
    taken[ends[more]] = True
    offsets = np.concatenate((np.zeros(1, np.int64), np.cumsum(taken)))[rows]
    return pa.Array.from_buffers(pa.large_string(), len(rows) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[taken].tobytes())]).cast(pa.string())


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Of every text: the number of words, its runs, and the text without repetitions."""
    data, rows = text_bytes(texts)
    starts, ends, at = word_spans(data, rows)
    first, sizes = at[:-1], np.diff(at)
    run, size, period = find_runs(span_hashes(data, starts, ends, EXACT), first)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    repeated = np.zeros(len(starts) + 1, np.int64)
    np.add.at(repeated, run + period, 1)
    np.add.at(repeated, run + size, -1)
    text = _collapsed(data, starts, ends, np.cumsum(repeated)[:-1] == 0, rows, doc)
    offsets = np.concatenate(([0], np.cumsum(np.bincount(doc[run], minlength=len(sizes))))).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(run - first[doc[run]]), pa.array(size), pa.array(period)], names=["start", "length", "period"])
    return pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), runs), text


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the repeated stretches of every whole text and leave one period of each.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    what stands between ASCII blanks.  A run is a stretch of at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods whose words equal those
    one period later, and that cannot be extended; its period is the smallest.
    Returns for each row ``doc_id``, ``n_words``, ``runs`` (start, length and
    period in words, by start and period) and ``collapsed``: the words joined
    by one space, without those that any run has after its first period.  A
    null or blank text has no words, no runs and an empty ``collapsed``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = held = 0
            sizes = np.diff(text_bytes(batch.column(1))[1]).tolist()
            for i, size in enumerate(sizes):
                held += size
                if held >= TOGETHER or i + 1 == len(sizes):
                    part = batch.slice(start, i + 1 - start)
                    yield pa.RecordBatch.from_arrays([part.column(0), *_search(part.column(1))], names=["doc_id", "n_words", "runs", "collapsed"])
                    start, held = i + 1, 0

    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, schema)
