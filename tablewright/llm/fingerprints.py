"""Fingerprints of texts that survive inserted, removed and replaced passages.

A rolling gear hash over the last bytes cuts a text into chunks wherever its
content says so; an edit therefore changes only the chunks it touches.  Cutting
is normalised: few places qualify below the usual chunk size and many above
it, which keeps sizes even.  The fingerprint is the set of chunk digests with
their lengths, and likeness is the share of one text's chunks, by length, that
the other text has too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.running import ordered_buckets
from tablewright.llm.words import EXACT, mix, span_hashes

#: Least, usual and greatest chunk size in bytes.
LEAST, USUAL, MOST = 24, 48, 256
#: Bytes that the rolling hash covers.
WINDOW = 32
#: Bits that are zero where a chunk may end: below the usual size, and above it.
STRICT, LOOSE = np.uint64(0x3F << 26), np.uint64(0xF << 26)
_GEAR = mix(EXACT)
_BLOCK = 1 << 20


def _cut_places(data: np.ndarray) -> tuple[list[int], list[int]]:
    """Ends of possible chunks under the strict and the loose rule."""
    strict, loose = [], []
    for low in range(0, len(data), _BLOCK):
        before = min(low, WINDOW - 1)
        rolled, width = _GEAR[data[low - before : low + _BLOCK]], 1
        while width < WINDOW:  # the hash of twice as many bytes from two halves
            longer = rolled.copy()
            longer[width:] += rolled[:-width] << np.uint64(width)
            rolled, width = longer, 2 * width
        rolled = rolled[before:]
        found = np.flatnonzero((rolled & LOOSE) == 0)
        loose += (found + low + 1).tolist()
        strict += (found[(rolled[found] & STRICT) == 0] + low + 1).tolist()
    return strict, loose


def chunk_set(text: str) -> np.ndarray:
    """The distinct chunks of a text as sorted numbers: a 32-bit digest, then the length less one in 8 bits."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    strict, loose = _cut_places(data)
    ends, at, n = [], 0, len(data)
    while at < n:
        i = bisect_left(strict, at + LEAST)
        if i < len(strict) and strict[i] < at + USUAL:
            at = strict[i]
        else:
            i = bisect_left(loose, at + USUAL)
            at = min(loose[i] if i < len(loose) else n, at + MOST, n)
        ends.append(at)
    ends = np.array(ends, np.int64)
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64) if len(ends) else ends
    digests = span_hashes(data, starts, ends, EXACT) >> np.uint64(32)
    return np.unique(digests << np.uint64(8) | (ends - starts - 1).astype(np.uint64))


def as_text(chunks: np.ndarray) -> str:
    """A chunk set as hexadecimal text, ten digits for each chunk."""
    return chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def likeness(own: np.ndarray, other: np.ndarray) -> float:
    """The part of ``own``, by chunk length, that ``other`` contains; two empty texts are alike."""
    if not len(own):
        return float(not len(other))
    sizes = (own & np.uint64(255)).astype(np.int64) + 1
    at = np.minimum(np.searchsorted(other, own), max(len(other) - 1, 0))
    return float(sizes[other[at] == own].sum() / sizes.sum()) if len(other) else 0.0


def with_next(docs: DataFrame) -> DataFrame:
    """Deal documents out so that each task sees neighbours in descending ``doc_id`` order.

    Returns ``doc_id``, ``text``, ``bucket`` and ``guest``, sorted.  Every bucket
    ends with a guest: the first document of the next one (of the first
    bucket after the last).
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("order_id"))
    dealt = ordered_buckets(keyed, "order_id", "bucket")
    heads = sorted(tuple(r) for r in dealt.groupBy("bucket").agg(F.max("order_id")).collect())  # a few rows for each shuffle partition
    above = [b for b, _ in heads[1:]] + [b for b, _ in heads[:1]]
    guests = docs.sparkSession.createDataFrame([(i, b) for (_, i), b in zip(heads, above, strict=True)], "head_id long, also long")
    joined = dealt.join(F.broadcast(guests), F.col("order_id") == F.col("head_id"), "left")
    places = F.when(F.col("also").isNull(), F.array(F.struct(F.col("bucket").cast("long").alias("bucket"), F.lit(False).alias("guest"))))
    places = places.otherwise(F.array(F.struct(F.col("bucket").cast("long").alias("bucket"), F.lit(False).alias("guest")), F.struct(F.col("also").alias("bucket"), F.lit(True).alias("guest"))))
    placed = joined.select("doc_id", "text", "order_id", F.inline(places))
    order = [F.col("bucket"), F.col("guest"), F.col("order_id").desc(), F.xxhash64("text")]
    return placed.repartition("bucket").sortWithinPartitions(*order).select("doc_id", "text", "bucket", "guest")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and a copy whose last third comes from the next document.

    The next document is the one before in ``doc_id`` order, and the last
    document's next is the first.  Returns ``doc_id``, ``n_chars``, the
    ``edited`` text, both fingerprints, and the likeness of the text to its
    edited copy (``near_edited``) and to the next document (``near_next``).  A
    null text counts as empty; rows without ``doc_id`` come last; rows that
    share one are ordered by a hash of their texts.
    """
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row whose next one has not come yet
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                out = []
                for doc_id, text, bucket, guest in zip(*(c.to_pylist() for c in whole.slice(k, 500).columns), strict=True):
                    text = text or ""
                    row = (doc_id, text, bucket, guest, chunk_set(text))
                    if held and held[2] == bucket and not held[3]:
                        own = held[1]
                        part = len(own) // 3
                        edited = own[: len(own) - part] + text[:part]
                        chunks = chunk_set(edited)
                        out.append((held[0], len(own), edited, as_text(held[4]), as_text(chunks), likeness(held[4], chunks), likeness(held[4], row[4])))
                    held = row
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

    return with_next(docs).mapInArrow(compare, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
