"""Byte-pair encoding and decoding with a word-level vocabulary file.

The file is a ``tokenizers`` JSON definition whose words end in a suffix such
as ``</w>``.  Merging runs on many words at once: their symbols lie in one
flat array, and every round replaces each word's lowest-ranked pair, found by
binary search over the sorted keys of all mergeable pairs.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.pieces import PieceEncoder, encoded_batches, id_lists
from tablewright.llm.words import word_spans

_NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordBpe:
    """A vocabulary with its merges, ready to encode and decode."""

    def __init__(self, definition: str):
        """``definition``: the text of the JSON file."""
        read = json.loads(definition)
        model = read["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.tokens = {i: t for t, i in vocab.items()} | {a["id"]: a["content"] for a in read["added_tokens"]}
        self._added = {a["content"]: a["id"] for a in read["added_tokens"]}
        self._find_added = regex.compile("(" + "|".join(map(regex.escape, self._added)) + ")")
        self._words = regex.compile(read["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = _byte_letters()
        self._inner = np.array([vocab[c] for c in letters], np.int64)
        self._last = np.array([vocab[c + suffix] for c in letters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks, self._made = keys[order], order, made

    def encoder(self) -> PieceEncoder:
        return PieceEncoder(word_spans, self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words: list[bytes] = []
        owner: list[int] = []
        fixed: list[tuple[int, int]] = []
        for i, piece in enumerate(pieces):
            parts = self._find_added.split(piece) if "<|" in piece else (piece,)
            for part in parts:
                if part in self._added:
                    fixed.append((len(words), self._added[part]))
                    words.append(b"x")
                    owner.append(i)
                elif part:
                    # Letters are lowered one by one, so a final sigma has no form of its own.
                    part = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                    found = self._words.findall(part)
                    words += [w.encode() for w in found]
                    owner += [i] * len(found)
        ids, sizes = self._merge(words)
        for at, token in fixed:
            ids[np.cumsum(sizes[: at + 1])[-1] - 1] = token
        return ids.astype(np.uint32), np.bincount(np.array(owner, np.int64), weights=sizes, minlength=len(pieces)).astype(np.int64)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ids = self._inner[data]
        ends = np.cumsum(sizes)
        ids[ends - 1] = self._last[data[ends - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        done_ids, done_words = [], []
        while len(ids):
            key = ids[:-1] << 32 | ids[1:]
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            rank = np.full(len(ids), _NO_RANK)
            rank[:-1] = np.where((self._keys[at] == key) & (word[:-1] == word[1:]), self._ranks[at], _NO_RANK)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lengths = np.diff(np.append(starts, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            open_ = lowest != _NO_RANK
            done_ids.append(ids[~open_])
            done_words.append(word[~open_])
            hit = (rank == lowest) & open_
            # In a run of overlapping equal pairs every other one is merged, from the left.
            places = np.flatnonzero(hit)
            if len(places):
                fresh = np.concatenate(([True], np.diff(places) != 1))
                run = places[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
                places = places[(places - run) % 2 == 0]
                ids[places] = self._made[rank[places]]
                open_[places + 1] = False
            ids, word = ids[open_], word[open_]
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return ids[order], np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by spaces, as a definition without a decoder has it."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def word_bpe(definition: str) -> WordBpe:
    """The vocabulary of a definition, built once per process."""
    return WordBpe(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text and the text that they decode to.

    ``vocabulary`` is the path of the definition file, read where the job is
    planned and sent to the tasks.  Returns ``doc_id``, ``ids`` (array<int>)
    and ``decoded`` for each row; a null text counts as empty and has no ids.
    """
    definition = read_definition(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(definition)
        for rows, ids, offsets in encoded_batches(batches, 1, bpe.encoder()):
            decoded = [bpe.decode(part) for part in np.split(ids, offsets[1:-1])]
            yield pa.RecordBatch.from_arrays([rows.column(0), id_lists(ids, offsets), pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
