"""Near-duplicate documents by bottom-k sketches.

Every document is a set of word shingles, hashed by one function.  Its sketch
is the ``SKETCH`` smallest hashes.  Inverted lists over runs of retained
values bring similar documents together, the union sketch estimates how
similar two of them are, and likely pairs are confirmed on their full sets.

Documents of the same set form one class and are compared once.  The members
of an inverted list are first compared with one pivot of the list, then with
several; only members that this leaves in different components are compared
with each other.  A list of many copies therefore costs comparisons in
proportion to its members, and no link that would join two components is left
out.

A pair at the least similarity of 0.8 shares no run of three retained values
with a probability of about one in two million; sets of up to ``SMALL``
shingles use the prefix filter instead, which never misses a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.llm.words import mix, shingle_sets
from tablewright.operators.components import connected_components

#: Values kept in a sketch.
SKETCH = 40
#: Consecutive retained values that make one entry of the inverted lists.
RUN = 3
#: Sets of up to this size are found by their prefix.
SMALL = 40
#: Pivots tried in each turn for every inverted list before its remaining members meet.
PIVOTS = (1, 16)
#: Columns of parity bits that bound how much two sets differ.
PARITIES = [f"odd{k}" for k in range(12)]
#: The estimate of a sketch lies within this distance of the similarity (over five standard deviations).
ESTIMATE_ERROR = 0.35


def _prefix(sizes: int, percent: int) -> int:
    return sizes - -(-sizes * percent // 100) + 1


def _list_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """The inverted lists that a set (sorted hashes) stands in."""
    keys = []
    if len(values) * percent <= SMALL * 100:
        keys.append(mix(values[: _prefix(len(values), percent)]))
    if len(values) > SMALL:
        low = values[:SKETCH]
        run = low[: len(low) - RUN + 1]
        for k in range(1, RUN):
            run = mix(run * np.uint64(31) + low[k : len(low) - RUN + 1 + k])
        keys.append(run)
    return np.unique(np.concatenate(keys))


def _parities(sets: list[np.ndarray]) -> list[pa.Array]:
    """Whether each residue of the hashes occurs an odd number of times: 512 bits for all, 256 for an eighth of them."""
    bits = np.zeros((len(sets), 768), np.uint8)
    for row, s in zip(bits, sets, strict=True):
        row[:512] = np.bincount((s & np.uint64(511)).view(np.int64), minlength=512) & 1
        eighth = s[(s >> np.uint64(9)) & np.uint64(7) == 0] >> np.uint64(12) & np.uint64(255)
        row[512:] = np.bincount(eighth.view(np.int64), minlength=256) & 1
    return [pa.array(c) for c in np.packbits(bits, axis=1).view(np.int64).T]


def _can_match(percent: int) -> Column:
    """Bounds on the similarity of sides ``a`` and ``b`` by their sizes and parities.

    Two sets differ in at least as many shingles as their parity bits do.  The
    eighth, which still tells long texts apart, may exceed its share of the
    differences by five standard deviations.
    """

    def differing(columns: list[str]) -> Column:
        return reduce(add, (F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in columns))

    n, m = F.col("a.n"), F.col("b.n")
    most = (n + m) * (100 - percent) / (100 + percent)
    return (
        (F.least(n, m) * 100 >= F.greatest(n, m) * percent)
        & (differing(PARITIES[:8]) <= most)
        & (differing(PARITIES[8:]) <= most / 8 + 5 * F.sqrt(most * 7 / 64) + 1)
    )


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))


def sketch_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: ``doc_id``, the hash of its text, its set's size and digest, sketch and inverted-list keys."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                sets = shingle_sets(batch.column(1), width)
                marks = mix(np.array([[np.bitwise_xor.reduce(mix(s)), s.sum(dtype=np.uint64), len(s)] for s in sets], np.uint64).reshape(-1, 3))
                marks = mix(marks[:, 0] * np.uint64(3) + marks[:, 1] * np.uint64(5) + marks[:, 2])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        batch.column(2),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([m if len(s) else None for m, s in zip(marks.view(np.int64), sets, strict=True)], pa.int64()),
                        *_parities(sets),
                        pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                        pa.array([_list_keys(s, percent).view(np.int64) if len(s) else s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "node", *PARITIES, "sketch", "keys"],
                )

    return _keyed(docs).mapInArrow(sketches, f"doc_id long, text_key long, n_shingles long, node long, {' long, '.join(PARITIES)} long, sketch array<long>, keys array<long>")


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose union sketch allows the similarity."""
    near = pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")

    def flip(sketch: str) -> Column:
        """Sketches are ordered as unsigned numbers, sorting here as signed ones; flipping the top bit makes both agree."""
        return F.transform(sketch, lambda x: x.bitwiseXOR(F.lit(-(1 << 63))))

    union = F.slice(F.sort_array(F.array_union(flip("sketch_a"), flip("sketch_b"))), 1, SKETCH)
    both = F.array_intersect(flip("sketch_a"), flip("sketch_b"))
    return near.filter(F.size(F.array_intersect(union, both)) >= F.size(union) * (percent / 100 - ESTIMATE_ERROR)).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs that reach the similarity on their full sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                left, right = (shingle_sets(batch.column(k), width) for k in (2, 3))
                keep = []
                for a, b in zip(left, right, strict=True):
                    both = len(a) + len(b) - len(np.union1d(a, b))
                    keep.append(100 * both >= percent * (len(a) + len(b) - both))
                yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    # The pivot side comes last: its texts meet the many rows of a group only inside the join.
    full = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return full.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text for each class of documents."""
    wanted = nodes.select("node", F.col("low.doc_id").alias("id"), F.col("low.text_key").alias("key"))
    rows = _keyed(docs)
    found = rows.join(wanted, (rows.text_key == wanted.key) & rows.doc_id.eqNullSafe(wanted.id))
    return found.select("node", "text").dropDuplicates(["node"])


def _groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each row's ``doc_id``, ``text_key`` and ``n_shingles``, and the same of its group's first document."""
    signs = stored(sketch_documents(docs, width, percent), "sketches")
    nodes = stored(
        signs.filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("low"),
            F.first("n_shingles").alias("n"),
            *(F.first(c).alias(c) for c in PARITIES),
            F.first("sketch").alias("sketch"),
            F.first("keys").alias("keys"),
        ),
        "sets",
    )
    entries = nodes.select("node", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1").select("key")
    lists = stored(entries.join(shared, "key").join(nodes.select("node", "n", *PARITIES), "node"), "lists")
    listed = nodes.join(lists.select("node").distinct(), "node", "left_semi")
    sketches = stored(listed.select("node", "sketch"), "listed")
    texts = stored(_texts(docs, listed), "texts")

    links = tried = labels = None
    open_lists = lists.withColumn("label", F.col("node"))
    for turn in range(len(PIVOTS) + 1):
        if turn < len(PIVOTS):
            drawn = F.xxhash64("node", F.lit(turn))
            first = F.min_by(F.struct("node", "label", "n", *PARITIES), drawn)
            others = open_lists.groupBy("key", F.pmod(drawn, F.lit(PIVOTS[turn])).alias("part")).agg(first.alias("pivot")).select("key", "pivot.*")
            apart = F.lit(True)
        else:
            # What is left: members outside their list's main component meet all others.
            per = open_lists.groupBy("key", "label").agg(F.count("*").alias("members"))
            main = per.groupBy("key").agg(F.max_by("label", "members").alias("main"))
            others = open_lists.join(main, "key").filter("label != main")
            apart = (F.col("a.label") == F.col("b.main")) | (F.col("a.node") < F.col("b.node"))
        met = open_lists.alias("a").join(others.alias("b"), F.col("a.key") == F.col("b.key"))
        met = met.filter((F.col("a.label") != F.col("b.label")) & apart & _can_match(percent))
        # Two pivots meet twice; any other pair keeps its pivot last.
        pairs = met.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        pairs = pairs.groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).agg(F.min(F.struct("a", "b")).alias("pair"))
        if tried is not None:
            pairs = pairs.join(tried, ["low", "high"], "left_anti")
        likely = stored(_likely(pairs.select("pair.*"), sketches, percent), "likely")
        both = likely.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        tried = both if tried is None else tried.unionByName(both)
        if not likely.isEmpty():
            found = stored(_confirmed(likely, texts, width, percent), "links")
            links = found if links is None else links.unionByName(found)
            labels = stored(connected_components(links), "labels")
            if turn < len(PIVOTS):
                now = lists.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
                mixed = now.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high").select("key")
                open_lists = stored(now.join(mixed, "key"), "lists")

    if labels is None:
        groups = nodes.select("node", F.col("low").alias("first"))
    else:
        named = nodes.select("node", "low").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        groups = named.join(named.groupBy("component").agg(F.min("low").alias("first")), "component").select("node", "first")
    out = signs.select("doc_id", "text_key", "n_shingles", "node").join(groups, "node", "left")
    alone = F.col("node").isNull()
    return out.select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("first_id"),
        F.when(alone, F.col("text_key")).otherwise(F.col("first.text_key")).alias("first_key"),
    )


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked when 100 * |intersection| >= ``percent`` * |union| of
    their sets of ``width``-word shingles.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that
    links lead to, itself included) and ``kept`` (it is that document).

    A document with fewer words has its whole word sequence as one shingle; a
    null or blank text has no shingles and is linked with nothing.  Rows with a
    null ``doc_id`` are linked like others but never name a component unless
    no member has an id.  An empty table gives an empty result.
    """
    groups = _groups(docs, width, percent)
    return groups.select("doc_id", "n_shingles", F.col("first_id").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("first_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of ``near_duplicate_groups``, with all its columns.

    It is the one with the smallest ``doc_id``.  Rows that repeat both
    ``doc_id`` and ``text`` are one document.
    """
    first = F.col("doc_id").eqNullSafe(F.col("first_id")) & F.col("text_key").eqNullSafe(F.col("first_key"))
    kept = _groups(docs, width, percent).filter(first).select(F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("doc_id").isNull().alias("_unnamed"), F.col("text_key").alias("_key")).distinct()
    keyed = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "_unnamed": F.col("doc_id").isNull(), "_key": F.xxhash64("text")})
    keys = ["_id", "_unnamed", "_key"]
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
