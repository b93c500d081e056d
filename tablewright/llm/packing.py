"""Pack documents into training sequences with a steady mixture of sources.

Every source is a queue of tokens.  Deficit round-robin serves the queues: in
each round, one sequence long, a source earns credit in proportion to its share
and sends whole quanta of tokens; credit below a quantum is its deficit, which
it carries to the next round.  The credit after any number of rounds has a
closed form, so each task computes the rounds of its own documents and deficits
carry over partitions as well.  The tokens of all rounds in order are cut into
full sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.pieces import encoded_batches, packed_ids, with_end
from tablewright.llm.running import ordered_buckets, running_total
from tablewright.llm.storage import stored
from tablewright.llm.word_bpe import read_definition, word_bpe

#: Tokens that a source sends at a time.
QUANTUM = 256


def _id_type(definition: str) -> str:
    """The narrowest type of stored ids."""
    return "<u2" if len(word_bpe(definition).tokens) <= 1 << 16 else "<u4"


def tokenize(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Store ``row``, ``doc_id``, ``source``, ``n_tokens`` and the ids as packed bytes, ``end_id`` last."""
    definition = read_definition(vocabulary)
    number = _id_type(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_bpe(definition).encoder()
        for rows, ids, offsets in encoded_batches(batches, 2, encoder):
            ids, offsets = with_end(ids, offsets, end_id)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(np.diff(offsets)), packed_ids(ids.astype(number), offsets)], names=["doc_id", "source", "n_tokens", "packed"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return stored(columns.mapInArrow(encode, "doc_id long, source string, n_tokens long, packed binary").withColumn("row", F.monotonically_increasing_id()), "tokens")


def schedule(sizes: DataFrame, length: int, shares: dict[str, float] | None = None) -> DataFrame:
    """Assign the tokens of documents (``row``, ``source``, ``n_tokens``) to sequences.

    ``shares`` gives target proportions by source; by default, and for sources
    that it lacks, the share is the source's part of all tokens.  Returns
    pieces: ``row``, ``start`` and ``size`` in the document, ``sequence_id``
    and ``offset`` there.
    """
    # Rows of one stored file share the upper part of their number: a stretch of the queue.
    queued = running_total(sizes.withColumn("stretch", F.shiftright("row", 33)), "n_tokens", "at", "stretch", [F.col("row")], ["source"])
    total = sizes.agg(F.sum("n_tokens")).first()[0] or 1
    share = F.col("of_source") / F.lit(float(total))
    for name, wanted in (shares or {}).items():
        share = F.when(F.col("source") == name, F.lit(float(wanted))).otherwise(share)
    speeds = sizes.groupBy("source").agg(F.sum("n_tokens").alias("of_source")).select(F.col("source").alias("queue"), share.alias("share"))
    served = queued.join(speeds, F.col("source").eqNullSafe(F.col("queue")))
    served = served.withColumn("quantum", F.explode(F.sequence(F.expr(f"at div {QUANTUM}"), F.expr(f"(at + n_tokens - 1) div {QUANTUM}"))))
    low, high = F.greatest("at", F.col("quantum") * QUANTUM), F.least(F.col("at") + F.col("n_tokens"), (F.col("quantum") + 1) * QUANTUM)
    sent = served.select(
        "row",
        "source",
        (low - F.col("at")).alias("start"),
        (high - low).alias("size"),
        low.alias("place"),
        F.ceil((F.col("quantum") + 1) * QUANTUM / (F.col("share") * length)).alias("round"),
    )
    order = [F.col("round"), F.col("source"), F.col("place")]
    laid = running_total(ordered_buckets(sent, "round", "bucket"), "size", "at", "bucket", order)
    cut = laid.withColumn("sequence_id", F.explode(F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + size - 1) div {length}"))))
    first, last = F.greatest("at", F.col("sequence_id") * length), F.least(F.col("at") + F.col("size"), (F.col("sequence_id") + 1) * length)
    return cut.select("row", (F.col("start") + first - F.col("at")).alias("start"), (last - first).alias("size"), "sequence_id", (first % length).alias("offset"))


def pack(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, shares: dict[str, float] | None = None) -> DataFrame:
    """Fill sequences of ``length`` tokens from all documents.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Every document is encoded
    whole (null: empty) and ends in ``end_id``.  Each token lies in exactly one
    piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  All sequences but the last are full.  Rows
    without a source form a queue of their own; rows that share a ``doc_id``
    stay separate documents.
    """
    tokens = tokenize(docs, vocabulary, end_id)
    pieces = stored(schedule(tokens.select("row", "source", "n_tokens"), length, shares), "pieces")
    by_row = pieces.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "size", "sequence_id", "offset"))).alias("pieces"))

    number = _id_type(read_definition(vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                doc_id, n_tokens, packed, pieces = whole.slice(first, 1000).columns
                doc = np.repeat(np.arange(len(pieces)), np.diff(pieces.offsets.to_numpy()))
                start, size, sequence, offset = pieces.flatten().flatten()
                # The pieces of a document follow each other without gaps.
                ids = np.frombuffer(b"".join(packed.to_pylist()), number).astype("<u4")
                ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(size.to_numpy())))
                yield pa.RecordBatch.from_arrays([doc_id.take(pa.array(doc)), start, size, packed_ids(ids, ends), n_tokens.take(pa.array(doc)), sequence, offset], names=names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    joined = tokens.join(by_row, "row").select("doc_id", "n_tokens", "packed", "pieces")
    return joined.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
