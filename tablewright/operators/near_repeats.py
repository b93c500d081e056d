"""Whether one event is followed by others nearby within days more often than chance explains.

Events are counted by map cell and day before anything is compared, and the
counts of neighbouring cells are summed, not paired: a crowded cell costs one
row a day.  Chance is what remains when the days of a series are dealt anew
among its events, many times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import stored

#: Map cells along each side of a tile, whose events are dealt together.
TILE = 32
#: Events dealt at once, those of all deals together.
AT_ONCE = 1 << 20


def count_near_pairs(counts: DataFrame, keys: list[str], days: int) -> DataFrame:
    """Pairs of events in the same or touching cells and at most ``days`` apart, for each combination of ``keys``.

    ``counts`` has the number of ``events`` by keys, ``cell_lat``, ``cell_lon``
    and ``day``.  Every cell sends its counts to half of the cells around it, so
    each pair is counted in one cell.
    """
    steps = F.array(*(F.struct(F.lit(a).alias("lat"), F.lit(o).alias("lon")) for a, o in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))))
    sent = counts.withColumn("_step", F.explode(steps)).withColumn("_own", (F.col("_step.lat") == 0) & (F.col("_step.lon") == 0))
    cell = [(F.col(c) + F.col(f"_step.{c[5:]}")).alias(c) for c in ("cell_lat", "cell_lon")]
    own, others = (F.sum(F.when(kind, F.col("events")).otherwise(0)) for kind in (F.col("_own"), ~F.col("_own")))
    met = sent.groupBy(*keys, *cell, "day").agg(own.alias("own"), others.alias("others"))
    soon = Window.partitionBy(*keys, "cell_lat", "cell_lon").orderBy("day").rangeBetween(-days, days)
    twice = F.col("own") * (F.sum(F.col("own") + 2 * F.col("others")).over(soon) - 1)
    return met.select(*keys, twice.alias("twice")).groupBy(*keys).agg(F.expr("sum(twice) div 2").alias("pairs"))


def shuffled_places(place: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where each ``place`` below ``size`` goes in a random order fixed by ``key``; no two places go to the same.

    The two halves of a place's bits are mixed in turns, which can be undone and
    so never merges two places.  Results beyond ``size`` are mixed again.  No list
    of all places is needed, so tasks can shuffle parts of one series.
    """
    half = np.maximum(3, (np.ceil(np.log2(size + 1.0)).astype("uint64") + np.uint64(1)) // np.uint64(2)).astype("uint64")
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = place.astype("uint64"), np.arange(len(place))
    while len(open_):
        x, h, m = out[open_], half[open_], mask[open_]
        for turn in range(4):
            low = x & m
            mixed = pd.util.hash_array(low ^ pd.util.hash_array(key[open_] + np.uint64(turn)))
            x = (low << h) | (((x >> h) ^ mixed) & m)
        out[open_] = x
        open_ = open_[x >= size[open_].astype("uint64")]
    return out.astype("int64")


def _count_dealt_pairs(within: int, seed: int):
    width = TILE + 2  # a tile's cells with one more on either side

    def pairs(row) -> np.ndarray:
        """Near and soon pairs of a tile's own cells for each deal from ``row.deal`` to ``row.last``."""
        lat, lon, first, events = (np.array(x, "int64") for x in (row.lat, row.lon, row.first, row.events))
        cell = (lat - row.tile_lat * TILE) * width + lon - row.tile_lon * TILE + 1
        calendar, ends, until = np.array(row.days, "int64"), np.cumsum(row.sizes), np.cumsum(events)
        calendar -= calendar.min()
        span, block = int(calendar.max()) + within + 1, (TILE + 1) * width
        own = pd.util.hash_array(np.array([row.series], "int64").astype("uint64"))
        deals = np.arange(row.deal, row.last + 1)
        keys = pd.util.hash_array(own ^ (np.uint64(seed << 32) + deals.astype("uint64")))
        # Events are counted by deal, cell and day, some at a time, so memory follows the number of cells and days.
        found, counts = np.zeros(0, "int64"), np.zeros(0, "int64")
        for start in range(0, int(until[-1]) * len(deals), AT_ONCE):
            deal, event = np.divmod(np.arange(start, min(start + AT_ONCE, int(until[-1]) * len(deals))), until[-1])
            at = np.searchsorted(until, event, side="right")
            place = shuffled_places(first[at] + event - (until - events)[at], np.full(len(at), row.total), keys[deal])
            day = calendar[np.searchsorted(ends, place, side="right")]
            more, times = np.unique((deal * block + cell[at]) * span + day, return_counts=True)
            both, where = np.unique(np.concatenate((found, more)), return_inverse=True)
            found, counts = both, np.bincount(where, np.concatenate((counts, times))).astype("int64")
        before = np.concatenate(([0], np.cumsum(counts)))
        line, column = np.divmod(found // span % block, width)
        inside = (line < TILE) & (column > 0) & (column <= TILE)
        mine, times = found[inside], counts[inside]

        def soon(step: int) -> np.ndarray:
            low, high = (np.searchsorted(found, mine + step * span + d, side=side) for d, side in ((-within, "left"), (within, "right")))
            return before[high] - before[low]

        twice = times * (soon(0) - 1 + 2 * sum(soon(step) for step in (1, width - 1, width, width + 1)))
        sums = np.concatenate(([0], np.cumsum(twice)))
        return np.diff(sums[np.searchsorted(mine, np.arange(len(deals) + 1) * block * span)]) // 2

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield pd.DataFrame({"series": row.series, "deal": range(row.deal, row.last + 1), "pairs": pairs(row)})

    return count


def _dealt_pairs(counts: DataFrame, within: int, deals: int, seed: int) -> DataFrame:
    """Pairs near and at most ``within`` days apart for each of ``deals`` random orders of every series' days.

    Where an event's day goes follows from its place in the series, so a task
    that has a tile of the map and the cells around it deals their days itself;
    only the cells travel, not the dealt events.
    """
    cells = counts.groupBy("series", "cell_lat", "cell_lon").agg(F.sum("events").alias("events"))
    before = Window.partitionBy("series").orderBy("cell_lat", "cell_lon").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("first", F.coalesce(F.sum("events").over(before), F.lit(0)))
    for side, steps in (("lat", (0, -1)), ("lon", (0, -1, 1))):
        tiles = F.array_distinct(F.array(*(F.floor((F.col(f"cell_{side}") + k) / TILE) for k in steps)))
        cells = cells.withColumn(f"tile_{side}", F.explode(tiles))
    own = F.max((F.floor(F.col("cell_lat") / TILE) == F.col("tile_lat")) & (F.floor(F.col("cell_lon") / TILE) == F.col("tile_lon")))
    listed = F.collect_list(F.struct(F.col("cell_lat").alias("lat"), F.col("cell_lon").alias("lon"), "first", "events"))
    tiles = cells.groupBy("series", "tile_lat", "tile_lon").agg(listed.alias("c"), F.sum("events").alias("n"), own.alias("own")).where("own AND n > 1")
    by_day = counts.groupBy("series", "day").agg(F.sum("events").alias("events")).groupBy("series")
    calendar = by_day.agg(F.sort_array(F.collect_list(F.struct("day", "events"))).alias("d"), F.sum("events").alias("total"))
    step = F.greatest(F.lit(1), F.least(F.lit(deals), F.expr(f"{AT_ONCE} div n"))).cast("int")
    split = tiles.withColumn("step", step).withColumn("deal", F.explode(F.sequence(F.lit(1), F.lit(deals), F.col("step"))))
    last = F.least(F.col("deal") + F.col("step") - 1, F.lit(deals)).alias("last")
    full = split.join(calendar, "series").select("series", "tile_lat", "tile_lon", "deal", last, "total", "c.lat", "c.lon", "c.first", "c.events", F.col("d.day").alias("days"), F.col("d.events").alias("sizes"))
    # The rows are few and take long, so their number of tasks must not follow their size.
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = full.repartition(tasks, "series", "tile_lat", "tile_lon", "deal").mapInPandas(_count_dealt_pairs(within, seed), "series long, deal int, pairs long")
    return dealt.groupBy("series", "deal").agg(F.sum("pairs").alias("dealt"))


def near_repeats(counts: DataFrame, group: str, days: int = 7, deals: int = 99, seed: int = 1234) -> DataFrame:
    """For each ``group``: its ``events``, the pairs near each other, those also soon after each other, and chance.

    ``counts`` has, for each group, ``cell_lat``, ``cell_lon`` and ``day`` (a
    number), the number of ``events`` and in ``low`` the smallest of their ids,
    each event having an id of its own.  ``expected`` is what near and soon
    pairs make likely if they have nothing to do with each other; null for a
    single event.  ``p_value`` is the share of random orders of the days, the
    real one included, with at least as many pairs both near and soon.
    """
    names = counts.groupBy(group).agg(F.min("low").alias("series"), F.sum("events").alias("events"))
    names = stored(names, "series")
    counts = stored(counts.join(names.select(group, "series"), group).select("series", "cell_lat", "cell_lon", "day", "events"), "series-counts")

    def pairs(over: DataFrame, name: str, within: int = 0) -> DataFrame:
        return count_near_pairs(over, ["series"], within).withColumnRenamed("pairs", name)

    places = counts.groupBy("series", "cell_lat", "cell_lon", F.lit(0).alias("day")).agg(F.sum("events").alias("events"))
    times = counts.groupBy("series", F.lit(0).alias("cell_lat"), F.lit(0).alias("cell_lon"), "day").agg(F.sum("events").alias("events"))
    found = names.join(pairs(places, "near_pairs"), "series").join(pairs(times, "soon_pairs", days), "series").join(pairs(counts, "pairs", days), "series")
    found = stored(found, "near-repeats")
    by_chance = _dealt_pairs(counts, days, deals, seed)
    fewer = by_chance.join(found.select("series", "pairs"), "series").where("dealt < pairs").groupBy("series").agg(F.count(F.lit(1)).alias("fewer"))
    n = F.col("events").cast("double")
    expected = F.try_divide(F.col("near_pairs").cast("double") * F.col("soon_pairs"), n * (n - 1) / 2)
    p_value = (F.lit(deals + 1) - F.coalesce("fewer", F.lit(0))) / F.lit(float(deals + 1))
    return found.join(fewer, "series", "left").select(group, "events", "near_pairs", "pairs", expected.alias("expected"), p_value.alias("p_value"))
