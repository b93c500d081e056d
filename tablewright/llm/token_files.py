"""Token ids of a corpus as ORC files in document order.

ORC keeps the ids as run-length encoded integers in stripes that are read in
parallel.  The files are sorted by document id and carry row indexes and a
Bloom filter on it, so a reader after some documents skips the other stripes.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.pieces import PieceEncoder, encoded_batches, id_lists, with_end
from tablewright.llm.running import ordered_buckets, running_total
from tablewright.llm.storage import stored
from tablewright.llm.word_bpe import read_definition
from tablewright.llm.words import BLANK

SCHEMA = "doc_id long, text_key long, ids array<int>"


#: Pieces encoded in one text.
_JOINED = 5_000
#: First bytes of white space beyond ASCII.
_WIDE = (0xC2, 0xE1, 0xE2, 0xE3)


def _after_wide_blank(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether white space beyond ASCII ends just before each place."""
    a, b, c = (data[np.maximum(places - k, 0)] for k in (3, 2, 1))
    general = (a == 0xE2) & (b == 0x80) & (((c >= 0x80) & (c <= 0x8A)) | np.isin(c, (0xA8, 0xA9, 0xAF)))
    return general | ((b == 0xC2) & np.isin(c, (0x85, 0xA0))) | np.isin(a.astype(int) << 16 | b.astype(int) << 8 | c, (0xE19A80, 0xE2819F, 0xE38080))


def piece_spans(data: np.ndarray, rows: np.ndarray, added: tuple[bytes, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every row before its stretches of white space, and before a last space that belongs to the next word.

    No byte-level token crosses these places.  Rows with one of the ``added``
    tokens stay whole: there, white space ends before the token.
    """
    if not len(data):
        return rows[:0], rows[:0], np.zeros(len(rows), np.int64)
    blank = BLANK[data]
    before, after = np.concatenate(([False], blank[:-1])), np.concatenate((blank[1:], [True]))
    edges = rows[1:-1]
    before[edges[edges < len(data)]] = False
    after[rows[1:][rows[1:] > 0] - 1] = True
    opens = np.flatnonzero(blank & ~before)
    cut = np.zeros(len(data), bool)
    cut[opens[~_after_wide_blank(data, opens)]] = True
    last = np.flatnonzero((data == 32) & before & ~after)
    cut[last[~np.isin(data[last + 1], _WIDE)]] = True
    text = data.tobytes() if added else b""
    for token in added:
        at = text.find(token)
        while at >= 0:
            row = int(np.searchsorted(rows, at, "right"))
            cut[rows[row - 1] : rows[row]] = False
            at = text.find(token, int(rows[row]))
    cut[rows[:-1][rows[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, rows)


@lru_cache(maxsize=2)
def byte_encoder(definition: str) -> PieceEncoder:
    """An encoder for a byte-level ``tokenizers`` definition, built once per process.

    Its tokens cross no boundary between the pieces of ``piece_spans``, so the
    library encodes every distinct piece once.
    """
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    added = tuple(t.content for t in library.get_added_tokens_decoder().values())
    (line_break,) = library.encode("\n", add_special_tokens=False).ids
    broken = re.compile(r"(?s).\s|\n|" + "|".join(map(re.escape, added)))

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Plain words are encoded as lines of one text; a line break is a token of its own."""
        sizes, parts = np.zeros(len(pieces), np.int64), []
        plain = [i for i, p in enumerate(pieces) if not broken.search(p) and not p.isspace()]
        groups = [plain[k : k + _JOINED] for k in range(0, len(plain), _JOINED)]
        for group in groups:
            (found,) = library.encode_batch_fast(["\n".join([*(pieces[i] for i in group), ""])], add_special_tokens=False)
            ids = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(ids == line_break)
            sizes[group] = np.diff(ends, prepend=-1) - 1
            parts.append(np.delete(ids, ends))
        others = np.setdiff1d(np.arange(len(pieces)), plain)
        for i, found in zip(others.tolist(), library.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False), strict=True):
            sizes[i] = len(found.ids)
            parts.append(np.array(found.ids, np.uint32))
        order = np.concatenate((np.array(plain, np.int64), others))
        starts = np.zeros(len(pieces), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        ends = np.cumsum(sizes)
        ids = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
        return ids[np.repeat(starts - ends + sizes, sizes) + np.arange(len(ids))], sizes

    return PieceEncoder(partial(piece_spans, added=tuple(t.encode() for t in added)), encode)


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text, append ``end_id`` and write the ids as ORC in ascending ``doc_id`` order.

    A null text counts as empty and yields the end id alone.  Rows that share
    a ``doc_id`` stand together, ordered by a hash of their texts; rows without
    one come last.
    """
    definition = read_definition(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(definition)
        for rows, ids, offsets in encoded_batches(batches, 2, encoder):
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), id_lists(*with_end(ids, offsets, end_id))], names=["doc_id", "text_key", "ids"])

    order = [F.col("doc_id").asc_nulls_last(), F.col("text_key").asc()]
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_docs = keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    written = sorted_docs.mapInArrow(encode, SCHEMA).write.option("orc.compress", "ZSTD")
    written.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files``: ``doc_id``, ``text_key`` and ``ids``."""
    return spark.read.schema(SCHEMA).orc(path)


def token_index(files: DataFrame) -> DataFrame:
    """Where each document's ids lie in the corpus, and a checksum of them.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers).
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            flat, at = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(at), pa.int64()), pa.array(sums, pa.int64())], names=["doc_id", "text_key", "n_tokens", "ids_crc32"])

    sizes = stored(files.mapInArrow(check, "doc_id long, text_key long, n_tokens long, ids_crc32 long"), "token-sizes")
    placed = running_total(ordered_buckets(sizes, "doc_id", "bucket"), "n_tokens", "start", "bucket", [F.col("doc_id").asc_nulls_last(), F.col("text_key").asc()])
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")
