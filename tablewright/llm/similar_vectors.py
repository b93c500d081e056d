"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are projected on their leading principal directions and sorted by
the grid cells that they fall in.  The sequence is cut into blocks, and joined
recursively: two intervals are split further only while their bounding boxes
are near enough to hold a link.  Blocks that remain are compared exactly.  They
are sent out in tiles of many blocks, so a vector travels once for each tile
that its own one meets, not for each block.

Equal vectors are compared once and counted with their number.  A pair of
blocks yields one row for each linked vector, however many links it has, so a
large group of near copies stays linear in size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.running import ordered_buckets
from tablewright.llm.storage import stored
from tablewright.operators.components import connected_components

#: Leading directions of the grid.
DIRECTIONS = 6
#: Vectors in a block, about.
BLOCK = 1000
#: Intervals that an interval is split into.
FANOUT = 16
#: Tiles that the blocks are dealt to, and the bytes of vectors that one may hold; more vectors make more tiles.
TILES, TILE_BYTES = 12, 1 << 25

_BLOCK_TYPE = "block long, low array<double>, high array<double>, nodes array<long>, copies array<long>, vectors binary"
_NO_LINKS = pa.table({name: pa.array([], pa.int64()) for name in ("node", "links", "other")})


def _units(raw: np.ndarray) -> np.ndarray:
    wide = raw.astype(np.float64)
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.zeros((0, 1))


def _blocks(classes: DataFrame, least: float) -> DataFrame:
    """One row for each stretch of the grid order, with its bounding box and vectors."""
    size = classes.select(F.size("embedding")).first()
    directions = min(DIRECTIONS, size[0]) if size else 1
    unit = Normalizer(inputCol="vector", outputCol="unit").transform(classes.select(array_to_vector("embedding").alias("vector")))
    basis = PCA(k=directions, inputCol="unit", outputCol="out").fit(unit).pc.toArray()
    side = float(np.sqrt(2 * (1 - least)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            seen = _units(_matrix(batch.column(2))) @ basis
            cells = np.floor(seen / side) + np.ceil(1 / side) + 1
            width = 2 * np.ceil(1 / side) + 3
            order = np.zeros(batch.num_rows)
            for k in range(directions):
                order = order * width + cells[:, k]
            order += (seen[:, -1] / side) % 1  # inside a cell by the last direction
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(order), pa.array(list(seen), pa.list_(pa.float64()))], names=["node", "copies", "embedding", "order", "seen"])

    def gather(rows: pa.Table) -> pa.Table:
        seen = _matrix(rows.column("seen").combine_chunks())
        vectors = _matrix(rows.column("embedding").combine_chunks()).astype("<f4").tobytes()
        line = {"block": rows.column("block")[0].as_py(), "low": seen.min(axis=0), "high": seen.max(axis=0), "nodes": rows.column("node").to_pylist(), "copies": rows.column("copies").to_pylist(), "vectors": vectors}
        return pa.Table.from_pylist([line], schema=pa.schema([("block", pa.int64()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("nodes", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("vectors", pa.binary())]))

    placed = classes.mapInArrow(place, "node long, copies long, embedding array<float>, order double, seen array<double>")
    blocks = ordered_buckets(placed, "order", "block", max(2, classes.count() // BLOCK)).withColumn("block", F.col("block").cast("long"))
    return stored(blocks.drop("order").groupBy("block").applyInArrow(gather, _BLOCK_TYPE), "blocks")


def _near(reach: float) -> Column:
    """Whether the boxes of sides ``a`` and ``b`` come within ``reach`` of each other."""

    def gap(low: str, high: str) -> Column:
        return F.zip_with(low, high, lambda x, y: F.greatest(x - y, F.lit(0.0)))

    apart = F.zip_with(gap("a.low", "b.high"), gap("b.low", "a.high"), lambda x, y: F.greatest(x, y))
    return F.aggregate(apart, F.lit(0.0), lambda s, x: s + x * x) <= F.lit(reach * reach + 1e-9)


def _near_blocks(blocks: DataFrame, least: float) -> DataFrame:
    """Pairs of blocks ``(a, b)`` that can hold links, found from the whole sequence downwards."""
    boxes = blocks.select("block", "low", "high")
    top = boxes.agg(F.max("block")).first()[0] or 0
    directions = len(boxes.select("low").first()[0])

    def corner(name: str, pick: Callable[[Column], Column]) -> Column:
        return F.array(*(pick(F.col(name)[k]) for k in range(directions))).alias(name)

    levels, span = [], 1
    while True:
        levels.append(boxes.groupBy(F.expr(f"block div {span}").alias("part")).agg(corner("low", F.min), corner("high", F.max)))
        if span > top:
            break
        span *= FANOUT
    pairs = levels.pop().select(F.col("part").alias("a"), F.col("part").alias("b"))
    reach = float(np.sqrt(2 * (1 - least)))
    for parts in reversed(levels):
        inside = parts.withColumn("whole", F.expr(f"part div {FANOUT}"))
        met = pairs.alias("p").join(inside.alias("a"), F.col("p.a") == F.col("a.whole")).join(inside.alias("b"), F.col("p.b") == F.col("b.whole"))
        pairs = stored(met.filter((F.col("a.part") <= F.col("b.part")) & _near(reach)).select(F.col("a.part").alias("a"), F.col("b.part").alias("b")), "near-blocks")
    return pairs


def _tile_width(blocks: DataFrame) -> int:
    """Blocks in a tile."""
    count, size = blocks.agg(F.count("*"), F.max(F.length("vectors"))).first()
    return max(1, min(-(-count // TILES), TILE_BYTES // (size or 1)))


def _tiles(pairs: DataFrame, width: int) -> DataFrame:
    """For two tiles of ``width`` blocks that hold pairs: each block of these pairs, once, with its ``partners`` to compare."""
    ends = F.array(F.struct(F.col("a").alias("block"), F.col("b").alias("partner")), F.struct(F.col("b").alias("block"), F.lit(None).cast("long").alias("partner")))
    met = pairs.select(F.expr(f"a div {width}").alias("tile_a"), F.expr(f"b div {width}").alias("tile_b"), F.inline(ends))
    return met.groupBy("tile_a", "tile_b", "block").agg(F.collect_list("partner").alias("partners"))  # nulls are left out


def _links(blocks: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """For each pair of blocks and vector with links there: how many, and one vector that links lead to."""

    def compare(met: pa.Table) -> Iterator[pa.Table]:
        """Compare the blocks of two tiles, each with its ``partners``."""
        place = {block: k for k, block in enumerate(met.column("block").to_pylist())}

        def unpacked(k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            nodes, copies = (met.column(c)[k].values.to_numpy() for c in ("nodes", "copies"))
            return nodes, copies, _units(np.frombuffer(met.column("vectors")[k].as_buffer(), "<f4").reshape(len(nodes), -1))

        for block, k in place.items():
            partners = met.column("partners")[k].as_py()
            if not partners:
                continue
            all_a, copies_a, a = unpacked(k)
            for partner in partners:
                all_b, copies_b, b = unpacked(place[partner])
                linked = a @ b.T >= least
                if partner == block:
                    np.fill_diagonal(linked, False)
                rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                if not len(rows):
                    continue
                linked = linked[np.ix_(rows, columns)]
                nodes_a, nodes_b = all_a[rows], all_b[columns]
                left, right = nodes_a, nodes_b
                most = np.iinfo(np.int64).max
                while True:  # spread the smallest node along the links
                    right_now = np.minimum(right, np.where(linked, left[:, None], most).min(axis=0))
                    left_now = np.minimum(left, np.where(linked, right_now, most).min(axis=1))
                    if (left_now == left).all() and (right_now == right).all():
                        break
                    left, right = left_now, right_now
                yield pa.table({"node": nodes_a, "links": linked @ copies_b[columns], "other": left})
                if partner != block:
                    yield pa.table({"node": nodes_b, "links": linked.T @ copies_a[rows], "other": right})

    def compare_tiles(met: pa.Table) -> pa.Table:
        return pa.concat_tables([_NO_LINKS, *compare(met)])

    sent = _tiles(pairs, _tile_width(blocks)).join(blocks.select("block", "nodes", "copies", "vectors"), "block")
    return stored(sent.groupBy("tile_a", "tile_b").applyInArrow(compare_tiles, "node long, links long, other long"), "vector-links")


def similar_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link all vectors whose cosine is at least ``least``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns for each row
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest ``vec_id`` that links lead to, itself included) and ``kept`` (it is
    that one).  Vectors that are null, empty or zero, or hold a null, NaN or
    infinity, link with nothing.  Vectors link with others of their own length.
    """
    e = F.col("embedding").cast("array<float>")
    finite = F.forall(e, lambda x: F.coalesce((x < float("inf")) & (x > -float("inf")), F.lit(False))) & F.exists(e, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(F.coalesce(finite, F.lit(False)), e).alias("embedding"))
    rows = rows.withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    classes = rows.filter("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding"), F.min("vec_id").alias("low_id"))
    classes = stored(classes, "vectors")
    links = classes.sparkSession.createDataFrame([], "node long, links long, other long")
    lengths = classes.groupBy(F.size("embedding").alias("length")).count().filter("count > 1").orderBy("length").collect()
    for length, _ in lengths:
        blocks = _blocks(classes.filter(F.size("embedding") == length).select("node", "copies", "embedding"), least)
        links = links.unionByName(_links(blocks, _near_blocks(blocks, least), least))
    labels = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = classes.select("node", "copies", "low_id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("low_id").alias("component_id"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = named.join(lowest, "component").join(counts, "node", "left").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("vec_id", "node").join(found, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
