"""Mine hard negatives: close neighbours of an anchor that have another label.

The nearest rows of an anchor's own label are its positives.  A hard negative
scores a given share of a positive's score, and the best such rows are returned.

The search filters by segment summaries.  Of every vector, each segment's mean
and deviation are stored: the score of two segments lies within the product of
their means, more or less the product of their deviations.  These bounds are
summed over few long segments first and over more and shorter ones for the rows
that remain; only what those leave is scored exactly.

Anchors and rows are packed into blocks, and every block of anchors meets every
block of rows, so the work spreads evenly whatever the labels are.  A task keeps
the best matches of the anchors at hand, which also sharpens the filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import stored

#: Rows, and anchors with their limits, packed into a block.
BLOCK, ANCHOR_BLOCK = 1024, 4096
#: Segments of a vector at each step of the filter.
SEGMENTS = (1, 4, 16)
#: Blocks of anchors that a task keeps at hand.
AT_HAND = 4
#: Below every score.
_NONE = -(1 << 62)

_ROWS = ["id", "label"]
_ANCHORS = ["id", "label", "key", "low", "high"]


def summarize(vectors: np.ndarray) -> np.ndarray:
    """For each step of the filter the segments' means and deviations, and a margin for rounding, side by side."""
    parts, length = [], vectors.shape[1]
    margin = 1e-6 * np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    for count in SEGMENTS:
        n = min(count, length)
        starts = np.arange(n) * length // n
        sizes = np.diff(np.append(starts, length))
        means = np.add.reduceat(vectors, starts, axis=1) / sizes
        apart = vectors - np.repeat(means, sizes, axis=1)
        # Scaled by the root of the length, so that products are those of whole segments.
        parts += [means * np.sqrt(sizes), np.sqrt(np.add.reduceat(apart * apart, starts, axis=1)), margin]
    return np.concatenate(parts, axis=1)


def _blocks(rows: DataFrame, columns: list[str], together: int = BLOCK) -> DataFrame:
    """Pack rows with vectors of equal length into blocks of about ``together``; ``columns`` hold whole numbers."""
    names = [*columns, "vectors", "summaries"]

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        vectors = np.stack(table.column("vector").to_numpy())
        narrow = vectors.astype("<i4" if np.abs(vectors).max() < 1 << 31 else "<i8")
        packed = [*(table.column(c).to_numpy().astype("<i8") for c in columns), narrow, summarize(vectors.astype(float))]
        line = {"size": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int64())}
        return pa.table(line | {n: pa.array([x.tobytes()], pa.binary()) for n, x in zip(names, packed, strict=True)})

    sized = rows.withColumn("size", F.size("vector"))
    counts = sized.groupBy("size").agg(F.ceil(F.count("*") / together).alias("blocks"))  # one row for each length of vector
    # Joined by length without a broadcast, all vectors of one length would be packed by one task.
    dealt = sized.join(F.broadcast(counts), "size").withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.col("blocks")))
    schema = f"size int, block long, {' binary, '.join(names)} binary"
    return stored(dealt.drop("blocks").groupBy("size", "block").applyInArrow(pack, schema), "vector-blocks")


def _unpacked(columns: list[str], line: list[bytes]) -> dict[str, np.ndarray]:
    out = {c: np.frombuffer(x, "<i8") for c, x in zip(columns, line, strict=False)}
    rows, size = len(out["id"]), line[-1]
    vectors = np.frombuffer(line[-3], f"<i{len(line[-3]) // (rows * size)}")
    return out | {"vectors": vectors.reshape(rows, size), "summaries": np.frombuffer(line[-2]).reshape(rows, -1)}


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; through floating point where that holds them exactly."""
    a, b = a.astype(float), b.astype(float)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 1 << 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class _Best:
    """The best matches found so far for the anchors of one block.

    An anchor may stand there several times with different limits; it is
    compared once for all of them.
    """

    def __init__(self, anchors: dict[str, np.ndarray], wanted: int, own_label: bool):
        self.anchors, self.wanted, self.own_label = anchors, wanted, own_label
        shape = (len(anchors["id"]), wanted)
        self.scores, self.ids = np.full(shape, _NONE), np.zeros(shape, np.int64)
        differs = [np.diff(anchors[c]) != 0 for c in ("id", "label")] + [(anchors["vectors"][1:] != anchors["vectors"][:-1]).any(axis=1)]
        self.firsts = np.flatnonzero(np.append(True, np.any(differs, axis=0)))
        self.times = np.diff(np.append(self.firsts, shape[0]))
        self.distinct = {c: anchors[c][self.firsts] for c in ("id", "label", "vectors", "summaries")}

    def meet(self, rows: dict[str, np.ndarray]) -> None:
        a, columns, start = self.distinct, np.arange(len(rows["id"])), 0
        same = a["label"][:, None] == rows["label"]
        open_ = same & (a["id"][:, None] != rows["id"]) if self.own_label else ~same
        lows, highs = np.maximum(self.anchors["low"], self.scores[:, -1]), self.anchors["high"]
        least, most = np.minimum.reduceat(lows, self.firsts)[:, None], np.maximum.reduceat(highs, self.firsts)[:, None]
        limited = highs.min() < -_NONE
        for count in SEGMENTS:
            n = min(count, a["vectors"].shape[1])
            mine, theirs = a["summaries"][:, start : start + 2 * n + 1], rows["summaries"][columns, start : start + 2 * n + 1]
            open_ &= mine @ theirs.T >= least
            if limited:
                open_ &= np.concatenate((mine[:, :n], -mine[:, n:]), axis=1) @ theirs.T <= most
            some = open_.any(axis=0)
            columns, open_, start = columns[some], open_[:, some], start + 2 * n + 1
        if len(columns):
            scores = _products(a["vectors"], rows["vectors"][columns])
            who, column = np.nonzero(open_ & (scores >= least) & (scores <= most))
            self._add(who, scores[who, column], rows["id"][columns[column]])

    def _add(self, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in scored rows of the distinct anchors ``who`` wherever they lie within the limits and are among the best."""
        for turn in range(self.times.max()):
            there = self.times[who] > turn
            places = self.firsts[who[there]] + turn
            fits = (scores[there] >= np.maximum(self.anchors["low"], self.scores[:, -1])[places]) & (scores[there] <= self.anchors["high"][places])
            places = places[fits]
            changed = np.unique(places)
            if not len(changed):
                continue
            all_places = np.append(places, np.repeat(changed, self.wanted))
            all_scores = np.append(scores[there][fits], self.scores[changed])
            all_ids = np.append(ids[there][fits], self.ids[changed])
            order = np.lexsort((all_ids, -all_scores, all_places))
            # Every changed place has at least ``wanted`` entries, the earlier ones included.
            best = order[np.searchsorted(all_places[order], changed)[:, None] + np.arange(self.wanted)]
            self.scores[changed], self.ids[changed] = all_scores[best], all_ids[best]

    def batch(self) -> pa.RecordBatch:
        places, ranks = np.nonzero(self.scores > _NONE)
        found = self.anchors["key"][places], self.ids[places, ranks], self.scores[places, ranks]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["key", "id", "score"])


def _best_matches(anchors: DataFrame, blocks: DataFrame, wanted: int, own_label: bool) -> DataFrame:
    """``key``, ``rank``, ``id`` and ``score`` of the best rows for each anchor whose scores lie from ``low`` to ``high``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_hand: dict[tuple[int, int], _Best] = {}
        for batch in batches:
            for k in range(batch.num_rows):
                size, group, *line = (c[k].as_py() for c in batch.columns)
                if (size, group) not in at_hand:
                    if len(at_hand) == AT_HAND:
                        yield from (best.batch() for best in at_hand.values())
                        at_hand.clear()
                    at_hand[size, group] = _Best(_unpacked(_ANCHORS, [*line[:7], size]), wanted, own_label)
                at_hand[size, group].meet(_unpacked(_ROWS, [*line[7:], size]))
        yield from (best.batch() for best in at_hand.values())

    # Blocks of rows are dealt to lanes, and every lane has all blocks of anchors.
    lanes = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = _blocks(anchors.select("vector", *_ANCHORS), _ANCHORS, ANCHOR_BLOCK).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    dealt = blocks.withColumn("lane", F.pmod("block", F.lit(lanes)).cast("int")).repartition(lanes, "size", "lane")
    # A merge join brings all rows of a lane for one block of anchors before the next block, so few blocks need to be at hand.
    met = groups.hint("merge").alias("a").join(dealt.alias("b"), ["size", "lane"])
    columns = [f"a.{c}" for c in ("block", *_ANCHORS, "vectors", "summaries")] + [f"b.{c}" for c in (*_ROWS, "vectors", "summaries")]
    found = met.select("size", *(F.col(c).alias(c.replace(".", "_")) for c in columns)).mapInArrow(search, "key long, id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id")))
    return ranked.filter(F.col("rank") <= wanted)


def _share(score: str, percent: int, up: bool) -> Column:
    """``percent`` of a score as a whole number, rounded up or down."""
    part = F.col(score) * (-percent if up else percent)
    whole = (part - F.pmod(part, F.lit(100))) / 100
    return (-whole if up else whole).cast("long")


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 10, shares: tuple[int, int] = (30, 90)
) -> DataFrame:
    """Find hard negatives for each anchor and each of its nearest rows of the same label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a
    condition on its columns.  Components become ``floor(scale * x)``, so scores
    (inner products) are whole numbers.  An anchor's positives are its
    ``positives`` best other rows of its label.  Negatives are the
    ``negatives`` best rows of other labels whose scores lie within ``shares``
    percent of the positive's.  Among equal scores the smaller ``vec_id`` comes
    first.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without a label, and vectors that are null or empty or hold a null,
    NaN or infinity, take no part; vectors meet others of their own length.
    Rows equal in all three columns count once; rows that share only a
    ``vec_id`` each stand for themselves.
    """
    e = F.col("embedding")
    finite = F.forall(e, lambda x: F.coalesce((x < float("inf")) & (x > -float("inf")), F.lit(False)))
    usable = vectors.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size(e) > 0) & finite)
    rows = usable.select(
        F.col("vec_id").cast("long").alias("id"),
        F.xxhash64("label").alias("label"),
        F.transform(e, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    rows = stored(rows.distinct(), "vectors")
    blocks = _blocks(rows.drop("anchor"), _ROWS)
    every = rows.filter("anchor").drop("anchor").withColumns({"key": F.xxhash64("id", "label", "vector"), "low": F.lit(_NONE + 1), "high": F.lit(-_NONE)})
    near = _best_matches(every, blocks, positives, own_label=True)
    near = near.select("key", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place"))
    pairs = every.select("key", "id", "label", "vector").join(near, "key")
    pairs = pairs.withColumns({"key": F.xxhash64("key", "place"), "low": _share("positive_score", shares[0], True), "high": _share("positive_score", shares[1], False)})
    pairs = stored(pairs.filter("low <= high"), "positives")
    found = _best_matches(pairs, blocks, negatives, own_label=False)
    found = found.select("key", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = pairs.select("key", F.col("id").alias("anchor_id"), "positive_id", "positive_score").join(found, "key")
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
