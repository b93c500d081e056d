"""A hierarchical Pitman-Yor language model over word pairs, words and their spelling.

Each word has a Chinese restaurant for what follows it: the customers are the
tokens after that word, the dishes are words.  A new table there orders its
word from the restaurant of all words, and a new table there from the spelling
restaurants: the letters of a word, each in the restaurant of the two letters
before it, which shares its parent with all contexts that end in the same
letter, and those share one root.  Seating is drawn by Gibbs sweeps, each given
the state that the last one left, and the kept sweeps are averaged.

A draw depends only on the words and the sweep, never on partitioning, so the
tables of words and pairs stay distributed and tasks can be repeated.  A pair
that occurs once always has one table, so only repeated pairs take part in the
sweeps.  What reaches the driver is the seating of letters, bounded by the
number of byte triples.  Unknown words share the probability that known words
leave.

Word pairs outnumber all else.  Their hashes fall into ``PARTS`` ranges, which
are counted, weighed and looked up one after the other, so only a part of them
is shuffled at a time; tables of earlier sweeps are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import Versions, stored
from tablewright.llm.words import mix, span_hashes, text_bytes, word_spans

#: Gibbs sweeps, and how many of the last are averaged.
SWEEPS, KEPT = 4, 3
#: Bytes of text whose words are counted together.
TOGETHER = 8_000_000
#: Ranges of hashes that are worked on one after the other; a power of two, at least 4.
PARTS = 4
#: Strength of all restaurants, and discount of the spelling restaurants.
STRENGTH, LETTER_DISCOUNT = 1.0, 0.5
#: The token after a document's last word, and before its first, spelled as a blank, which no word has.
_END = mix(np.array([1], np.uint64))[0]
_LONGS, _INTS, _DOUBLES = pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.float64())
_DEALT = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("pairs", pa.bool_()), ("doc_ids", _LONGS), ("texts", _LONGS), ("sizes", _LONGS), ("tokens", _LONGS), ("spread", _INTS), ("docs", _INTS), ("counts", _INTS)])
_SUMS = pa.schema([("block", pa.int64()), ("doc_ids", _LONGS), ("texts", _LONGS), ("sizes", _LONGS), ("docs", _INTS), ("known", _LONGS), ("base", _DOUBLES), ("score", _DOUBLES)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _draw(seed: np.ndarray, turn: int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the seeds and the turn alone."""
    return ((mix(seed + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, seed: np.ndarray) -> np.ndarray:
    """Draw the number of tables at which each dish's customers sit.

    A customer opens a table in proportion to ``weight`` and joins one in
    proportion to the customers of the dish less the discounts of its tables.
    The first few customers are seated one by one, the others in groups of a
    quarter of those already there, for which the chance hardly changes.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    for k in range(1, 8):
        opens = _draw(seed, k) * (weight + k - discount * tables) < weight
        tables += opens & (customers > k)
    open_, seated, turn = np.flatnonzero(customers > 8), 8.0, 8
    while len(open_):
        coming = np.minimum(np.ceil(seated / 4), customers[open_] - seated)
        opens = weight[open_] / (weight[open_] + seated + coming / 2 - discount * tables[open_])
        mean, one, two = coming * opens, _draw(seed[open_], turn), _draw(seed[open_], turn + 1)
        spread = np.where(mean > 5, np.sqrt(mean * (1 - opens) * -2 * np.log(one)) * np.cos(2 * np.pi * two), 0)
        tables[open_] += np.clip(np.floor(mean + spread + _draw(seed[open_], turn + 2)), 0, coming)
        seated, turn = seated + np.ceil(seated / 4), turn + 3
        open_ = open_[customers[open_] > seated]
    return tables


@dataclass
class Spelling:
    """Probabilities of letters after two others: sorted keys (three bytes) and the value of each."""

    keys: np.ndarray
    chances: np.ndarray
    #: For each level the tables in each dish's restaurant, and the dish's probability in its parent.
    seats: tuple[tuple[np.ndarray, np.ndarray], ...] = ()

    def words(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of each word, given its letter keys in one array."""
        if not len(self.keys):
            return np.full(len(starts), 1e-9)
        logs = np.log(self.chances)[np.searchsorted(self.keys, letters)]
        return np.exp(np.add.reduceat(logs, starts)) if len(starts) else np.zeros(0)


def seat_letters(keys: np.ndarray, customers: np.ndarray, sweep: int, last: Spelling) -> Spelling:
    """One sweep over the spelling restaurants, from the longest contexts to the root, given the last one's state."""
    levels = [(keys, customers.astype(np.float64))]
    seats = []
    for level in range(3):
        keys, count = levels[-1]
        room, place = np.unique(keys >> 8, return_inverse=True)
        opened, above = last.seats[level] if last.seats else (np.bincount(place)[place], 1 / 256)  # at first, a table for each dish
        weight = (STRENGTH + LETTER_DISCOUNT * opened) * above
        tables = seat(count, weight, LETTER_DISCOUNT, mix(keys.astype(np.uint64) + np.uint64((level << 32) + (sweep << 40))))
        seats.append((place, tables, np.bincount(place, tables), np.bincount(place, count)))
        if level < 2:
            below, at = np.unique(keys & (0xFFFF if level == 0 else 0xFF), return_inverse=True)
            levels.append((below, np.bincount(at, tables)))
    chance, state = np.full(len(levels[2][0]), 1 / 256), []
    for level in (2, 1, 0):
        keys, count = levels[level]
        place, tables, all_tables, all_count = seats[level]
        if level < 2:
            chance = chance[np.searchsorted(levels[level + 1][0], keys & (0xFFFF if level == 0 else 0xFF))]
        state.insert(0, (all_tables[place], chance))
        own = count - LETTER_DISCOUNT * tables
        chance = (own + (STRENGTH + LETTER_DISCOUNT * all_tables[place]) * chance) / (STRENGTH + all_count[place])
    return Spelling(levels[0][0], chance, tuple(state))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches up to about ``TOGETHER`` bytes and cut larger ones."""
    held, size = [], 0
    for batch in batches:
        for k in range(0, batch.num_rows, 200):
            part = batch.slice(k, 200)
            held.append(part)
            size += part.column("text").nbytes
            if size >= TOGETHER:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _letter_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every letter of the words, and their closing blank, with the two letters before it; and each word's first."""
    data, at = text_bytes(words)
    sizes = np.diff(at) + 1
    starts = np.cumsum(sizes) - sizes
    padded = np.full(int(sizes.sum()), 32, np.int64)
    padded[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes - 1)] = data
    one, two = np.roll(padded, 1), np.roll(padded, 2)
    one[starts] = two[starts] = 32
    longer = starts[sizes > 1] + 1
    two[longer] = 32
    return two << 16 | one << 8 | padded, starts


def count_words(docs: DataFrame) -> DataFrame:
    """Every distinct token of the texts: ``token`` (its hash), ``word`` and ``count``, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            data, rows = text_bytes(block.column("text"))
            starts, ends, _ = word_spans(data, rows)
            tokens, first, counts = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
            a, size = starts[first], (ends - starts)[first]
            stop = np.cumsum(size)
            letters = _LOWER[data[np.arange(stop[-1]) + np.repeat(a - stop + size, size)]] if len(a) else data
            offsets = np.concatenate(([0], stop)).astype(np.int64)
            words = pa.Array.from_buffers(pa.large_string(), len(a), [None, pa.py_buffer(offsets), pa.py_buffer(letters.tobytes())]).cast(pa.string())
            for k in range(0, len(a), 50_000):
                part = slice(k, k + 50_000)
                yield pa.RecordBatch.from_arrays([pa.array(tokens[part].view(np.int64)), words[part], pa.array(counts[part])], names=["token", "word", "count"])
            yield pa.RecordBatch.from_arrays([pa.array([_END.view(np.int64)]), pa.array([""]), pa.array([block.num_rows])], names=["token", "word", "count"])

    counted = docs.select("text").mapInArrow(count, "token long, word string, count long")
    return counted.groupBy("token").agg(F.min("word").alias("word"), F.sum("count").alias("count"))


def _sequence(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all rows, each row closed by an end, and the row of each token."""
    starts, ends, at = word_spans(data, rows)
    sizes = np.diff(at)
    tokens = np.full(len(starts) + len(sizes), _END)
    tokens[np.arange(len(starts)) + np.repeat(np.arange(len(sizes)), sizes)] = span_hashes(data, starts, ends)
    return tokens, np.repeat(np.arange(len(sizes)), sizes + 1)


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One hash for each pair of a token and the one before it."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _in_part(keys: np.ndarray, part: int) -> np.ndarray:
    """Which hashes lie in a range, the ranges being in the order of signed numbers."""
    return keys.view(np.int64) // ((1 << 64) // PARTS) + PARTS // 2 == part


def _rows_in_part(part: int) -> Column:
    """The same for the column ``token``, as bounds by which Parquet files of other ranges are skipped."""
    low = part * ((1 << 64) // PARTS) - (1 << 63)
    return F.col("token").between(low, low + (1 << 64) // PARTS - 1)


def count_pairs(docs: DataFrame, part: int) -> DataFrame:
    """Every distinct token after another whose hash is in a range: ``before``, ``token`` (hashes) and ``count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            tokens, _ = _sequence(*text_bytes(block.column("text")))
            before = np.roll(tokens, 1)  # the end of one row stands before the next
            keys = pair_keys(before, tokens)
            here = _in_part(keys, part)
            before, tokens = before[here], tokens[here]
            _, first, counts = np.unique(keys[here], return_index=True, return_counts=True)
            for k in range(0, len(first), 50_000):
                at = first[k : k + 50_000]
                yield pa.RecordBatch.from_arrays([pa.array(before[at].view(np.int64)), pa.array(tokens[at].view(np.int64)), pa.array(counts[k : k + 50_000])], names=["before", "token", "count"])

    return docs.select("text").mapInArrow(count, "before long, token long, count long").groupBy("before", "token").agg(F.sum("count").alias("count"))


@dataclass
class WordModel:
    """A fitted model.

    ``words`` has each ``token``, its ``count``, its ``score`` (log10, whatever
    stands before it) and ``back``, the log10 share that its own restaurant
    leaves to that of all words.  ``pairs`` has for each pair seen (``token``,
    by ``pair_keys``) what it adds to these two.
    """

    words: DataFrame
    pairs: DataFrame
    tokens: int
    distinct: int
    unknown_score: float


def _discount(counted: DataFrame) -> float:
    """The usual estimate from what occurs once and twice."""
    once, twice = counted.agg(F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first()
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def _orders(seats: DataFrame) -> DataFrame:
    """For each pair's two tokens: the tables that ordered it (``customers`` of the next restaurant) and those in its own (``opened``)."""
    none = F.lit(0.0)
    ends = F.array(F.struct("token", F.col("tables").alias("customers"), none.alias("opened")), F.struct(F.col("before").alias("token"), none.alias("customers"), F.col("tables").alias("opened")))
    return seats.select(F.inline(ends))


def _sums(orders: DataFrame) -> DataFrame:
    return orders.groupBy("token").agg(F.sum("customers").alias("customers"), F.sum("opened").alias("opened"))


def _with_words(pairs: DataFrame, of_token: DataFrame, of_before: DataFrame) -> DataFrame:
    """Join what is known of a pair's two words; a partition's words fit in memory, so the pairs need no sorting."""
    return pairs.join(of_token.hint("shuffle_hash"), "token").join(of_before.withColumnRenamed("token", "before").hint("shuffle_hash"), "before")


def fit_word_model(docs: DataFrame) -> WordModel:
    """Learn from all texts of ``docs`` (null: no words, only the end of a document)."""
    tables_on_disk = Versions(docs.sparkSession)
    store = tables_on_disk.store
    vocabulary = store(count_words(docs), "vocabulary")
    parts = [store(count_pairs(docs, k).withColumn("part", F.lit(k)), f"pairs-{k}") for k in range(PARTS)]
    pairs = reduce(DataFrame.unionByName, parts)
    total, distinct = vocabulary.agg(F.sum("count"), F.count("*")).first()
    pair_discount = _discount(pairs)
    one = F.lit(1.0).alias("tables")
    single = store(_sums(_orders(pairs.filter("count = 1").select("before", "token", one))), "single-pairs")
    seats = store(pairs.filter("count > 1").select("before", "token", "count", "part", one, F.lit(0.0).alias("kept")), "seats")
    state = vocabulary.select("token", "word", "count", F.lit(0.0).alias("kept_chance"), F.lit(0.0).alias("kept_opened"))
    spelling, tables, discount = Spelling(np.zeros(0, np.int64), np.zeros(0)), float(distinct), _discount(vocabulary)

    def seated(batch: pa.RecordBatch, spelling: Spelling, tables: float, sweep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        letters, starts = _letter_keys(batch.column("word"))
        weight = (STRENGTH + discount * tables) * spelling.words(letters, starts)
        seed = batch.column("token").to_numpy().view(np.uint64) + np.uint64(sweep)
        return seat(batch.column("customers").to_numpy(), weight, discount, seed), weight, letters, starts

    for sweep in range(SWEEPS + 1):  # the first only finds the words' chances while each pair has one table
        keep = float(sweep > SWEEPS - KEPT)

        def seat_pairs(batches: Iterator[pa.RecordBatch], sweep: int = sweep, keep: float = keep) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                before, token, count, _, kept, chance, opened = (c.to_numpy() for c in batch.columns)
                seed = pair_keys(before.view(np.uint64), token.view(np.uint64)) + np.uint64(sweep)
                found = seat(count, (STRENGTH + pair_discount * opened) * chance, pair_discount, seed)
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(found), pa.array(kept + keep * found)], names=["before", "token", "count", "part", "tables", "kept"])

        if sweep:
            given = _with_words(seats.drop("tables"), state.select("token", "chance"), state.select("token", "opened"))
            given = given.select("before", "token", "count", "part", "kept", "chance", "opened")
            seats = store(given.mapInArrow(seat_pairs, "before long, token long, count long, part int, tables double, kept double"), "seats")
        sums = _sums(single.unionByName(_orders(seats)))
        served = store(state.select("token", "word", "count", "kept_chance", "kept_opened").join(sums, "token"), "served")

        def orders(batches: Iterator[pa.RecordBatch], spelling: Spelling = spelling, tables: float = tables, sweep: int = sweep) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found, _, letters, starts = seated(batch, spelling, tables, sweep)
                keys, at = np.unique(letters, return_inverse=True)
                ordered = np.bincount(at, np.repeat(found, np.diff(np.append(starts, len(letters)))))
                whole = [found.sum(), batch.column("customers").to_numpy().sum()]
                yield pa.RecordBatch.from_arrays([pa.array(np.append(keys, [-1, -2])), pa.array(np.append(ordered, whole))], names=["letters", "tables"])

        found = served.mapInArrow(orders, "letters long, tables double").groupBy("letters").agg(F.sum("tables").alias("tables")).toPandas().sort_values("letters")
        tables, customers = (float(found["tables"][found["letters"] == k].sum()) for k in (-1, -2))
        found = found[found["letters"] >= 0]
        spelling = seat_letters(found["letters"].to_numpy(np.int64), found["tables"].to_numpy(), sweep, spelling)

        def chances(batches: Iterator[pa.RecordBatch], spelling: Spelling = spelling, tables: float = tables, customers: float = customers, sweep: int = sweep, keep: float = keep) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own, weight, _, _ = seated(batch, spelling, tables, sweep + 1)
                token, word, count, kept_chance, kept_opened, here, opened = batch.columns
                chance = (here.to_numpy() - discount * own + weight) / (STRENGTH + customers)
                kept = [pa.array(kept_chance.to_numpy() + keep * chance), pa.array(kept_opened.to_numpy() + keep * opened.to_numpy())]
                yield pa.RecordBatch.from_arrays([token, word, count, *kept, pa.array(chance), opened], names=["token", "word", "count", "kept_chance", "kept_opened", "chance", "opened"])

        state = store(served.mapInArrow(chances, "token long, word string, count long, kept_chance double, kept_opened double, chance double, opened double"), "words")

    chance, left = F.col("kept_chance") / KEPT, STRENGTH + pair_discount * F.col("kept_opened") / KEPT
    words = state.select("token", "count", F.log10(chance).alias("score"), F.log10(left / (STRENGTH + F.col("count"))).alias("back"))
    known = state.agg(F.sum(chance)).first()[0] or 0.0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, token, own, chance, left = (c.to_numpy() for c in batch.columns)
            keys = pair_keys(before.view(np.uint64), token.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.log10(1 + own / (left * chance)))], names=["token", "score"])

    tables_on_disk.remove("vocabulary", "single-pairs", "served")
    added, of_token, of_before = [], state.select("token", chance.alias("chance")), state.select("token", left.alias("left"))
    for k, part in enumerate(parts):
        own = seats.filter(F.col("part") == k).select("before", "token", (F.col("count") - pair_discount * F.col("kept") / KEPT).alias("own"))
        own = own.unionByName(part.filter("count = 1").select("before", "token", F.lit(1 - pair_discount).alias("own")))
        given = _with_words(own, of_token, of_before).select("before", "token", "own", "chance", "left")
        added.append(store(given.mapInArrow(add, "token long, score double"), f"pair-scores-{k}"))
        tables_on_disk.remove(f"pairs-{k}")
    tables_on_disk.remove("seats")
    return WordModel(words, reduce(DataFrame.unionByName, added), total or 0, distinct, float(np.log10(max(1 - known, 1e-12))))


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """Score every whole text.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those
    the model has seen), ``score`` (log10 probability of the text) and
    ``base_score`` (the same under word frequencies with 0.1 added to each
    count).  A null text counts as empty.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = min(partitions, max(16, partitions // PARTS))
    unknown_score, base_total = model.unknown_score, np.log10(model.tokens + 0.1 * (model.distinct + 1))

    def deal(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
        """For each shard of the part's tokens and pairs: which documents of a block have them, and how often."""
        for block in _blocks(batches):
            after, row = _sequence(*text_bytes(block.column("text")))
            n, number = block.num_rows, block.column("row")[0].as_py()
            lines = [{"shard": number % shards, "block": number, "doc_ids": block.column("doc_id").to_pylist(), "texts": block.column("text_hash").to_pylist(), "sizes": np.bincount(row, minlength=n)}]
            for pairs, keys in ((False, after), (True, pair_keys(np.roll(after, 1), after))):
                here = _in_part(keys, part)
                tokens, place = np.unique(keys[here], return_inverse=True)
                order = np.argsort(tokens.view(np.int64) % shards, kind="stable")
                tokens, rank = tokens.view(np.int64)[order], np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                both, counts = np.unique(rank[place] * n + row[here], return_counts=True)
                place, doc = both // n, both % n
                cuts = np.searchsorted(tokens % shards, np.arange(shards + 1))
                inner = np.searchsorted(place, cuts)
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    a, b = inner[k], inner[k + 1]
                    spread = np.bincount(place[a:b] - cuts[k])
                    lines.append({"shard": k, "block": number, "pairs": pairs, "tokens": tokens[cuts[k] : cuts[k + 1]], "spread": spread, "docs": doc[a:b], "counts": counts[a:b]})
            yield pa.RecordBatch.from_pylist(lines, schema=_DEALT)

    def look_up(_: tuple, dealt: pa.Table, words: pa.Table) -> pa.Table:
        """Each document's sums over the tokens of one shard."""
        words = words.sort_by("token")
        known, count, score = (words.column(c).to_numpy() for c in ("token", "count", "score"))
        lines = []
        for line in (dealt.slice(k, 1) for k in range(dealt.num_rows)):
            head = {"block": line.column("block")[0].as_py()}
            if line.column("doc_ids")[0].is_valid:
                lines.append(head | {c: line.column(c)[0].as_py() for c in ("doc_ids", "texts", "sizes")})
                continue
            tokens, spread, docs, counts = (line.column(c).combine_chunks().values.to_numpy() for c in ("tokens", "spread", "docs", "counts"))
            at = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
            found = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
            seen = np.where(found, count[at], 0) if len(known) else np.zeros(len(tokens))
            pairs = line.column("pairs")[0].as_py()
            missing = 0.0 if pairs else unknown_score
            logs = np.where(found, score[at], missing) if len(known) else np.full(len(tokens), missing)
            n, none = int(docs.max()) + 1, np.zeros(len(tokens))
            sums = [np.bincount(docs, counts * np.repeat(x, spread), n) for x in ((none, none, logs) if pairs else (found, np.log10(seen + 0.1), logs))]
            there = np.flatnonzero(np.bincount(docs, minlength=n))
            lines.append(head | {"docs": there, "known": sums[0][there].astype(np.int64), "base": sums[1][there], "score": sums[2][there]})
        return pa.Table.from_pylist(lines, schema=_SUMS)

    def add_up(parts: pa.Table) -> pa.Table:
        whole = next(x for x in parts.select(["doc_ids", "texts", "sizes"]).to_pylist() if x["doc_ids"] is not None)
        n = len(whole["doc_ids"])
        docs = np.concatenate([c.values.to_numpy() for c in parts.column("docs").drop_null().chunks] or [np.zeros(0, np.int32)])
        known, base, score = (np.bincount(docs, np.concatenate([x.values.to_numpy() for x in parts.column(c).drop_null().chunks] or [np.zeros(0)]), n) for c in ("known", "base", "score"))
        return pa.table({"doc_id": pa.array(whole["doc_ids"], pa.int64()), "text": pa.array(whole["texts"], pa.int64()), "n_tokens": np.array(whole["sizes"], np.int64), "n_known": known.astype(np.int64), "base_score": base.astype(np.float64), "score": score.astype(np.float64)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"))
    words = model.words.select("token", "count", (F.col("score") + F.col("back")).alias("score"))
    words = words.unionByName(model.pairs.select("token", F.lit(0).cast("long").alias("count"), "score")).withColumn("shard", F.pmod("token", F.lit(shards)))
    found = []
    for part in range(PARTS):
        dealt = rows.mapInArrow(partial(deal, part=part), "shard long, block long, pairs boolean, doc_ids array<long>, texts array<long>, sizes array<long>, tokens array<long>, spread array<int>, docs array<int>, counts array<int>")
        sums = dealt.groupBy("shard").cogroup(words.filter(_rows_in_part(part)).groupBy("shard")).applyInArrow(look_up, "block long, doc_ids array<long>, texts array<long>, sizes array<long>, docs array<int>, known array<long>, base array<double>, score array<double>")
        found.append(stored(sums.groupBy("block").applyInArrow(add_up, "doc_id long, text long, n_tokens long, n_known long, base_score double, score double"), "text-sums"))
    # Rows may come in another order each time, so a text's sums meet by its id and hash; rows alike in both share them.
    copies = (F.count("*") / PARTS).cast("int").alias("copies")
    whole = reduce(DataFrame.unionByName, found).groupBy("doc_id", "text", "n_tokens").agg(copies, *(F.sum(c).alias(c) for c in ("n_known", "base_score", "score")))
    each = whole.select("*", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    base = F.col("base_score") / F.col("copies") - F.col("n_tokens") * float(base_total)
    return each.select("doc_id", "n_tokens", (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"), base.alias("base_score"), (F.col("score") / F.col("copies")).alias("score"))
