"""Density clustering of places on a map.

A report is core when enough reports lie near it; core reports near each other
form a cluster, and other reports join the cluster of a core report near them.

Reports at one place are one row with a count.  Places fall into map cells so
small that all places in a cell are near each other: a cell with enough reports
makes them all core without comparing any, and the core places of a cell always
share a cluster.

Everything else is found within tiles a few times as wide as the distance, each
with the places around it.  A tile is flat enough to be cut into squares.  For a
place, whole squares are counted that lie within the distance, and those that
its circle crosses give an upper bound; squares get finer for the places that
this leaves open, and only the last ones' crossed squares are looked into.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import pi, sin, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.components import connected_components
from tablewright.session import stored

#: Metres from the centre of the sphere to its surface.
EARTH = 6_371_000.0
#: Width of a tile, in distances.
TILE = 5
#: Squares along the distance, from coarse to fine.
FINENESS = (8, 32, 128)
#: Places looked at together, and pairs of places compared together, about.
TOGETHER, PAIRS = 50_000, 1_000_000


class _Grid:
    """Cells whose diagonal is just below ``metres``; rows of cells follow the latitude."""

    def __init__(self, metres: float):
        self.side = 0.999 * metres / EARTH / sqrt(2)
        self.reach = 2 * sin(min(metres / EARTH, pi) / 2)

    def cell(self, phi: Column, lam: Column) -> Column:
        """One number for the cell of a place; cells are as wide as their row's widest part allows."""
        row = F.floor(phi / self.side)
        widest = F.cos(F.least(F.abs(row * self.side), F.abs((row + 1) * self.side)))
        return row * (1 << 32) + F.floor((lam + pi) * widest / self.side)

    def tiles(self, places: DataFrame) -> DataFrame:
        """Each place once for every ``tile`` that has it or places near it; ``home`` marks its own.

        Tiles are cubes in space, so poles and the date line need no care.
        """
        axes = {"x": F.cos("phi") * F.cos("lam"), "y": F.cos("phi") * F.sin("lam"), "z": F.sin("phi")}
        wide, reach = TILE * self.reach, self.reach * (1 + 1e-6)
        out = places.withColumn("own", F.struct(*(F.floor(x / wide).alias(c) for c, x in axes.items())))
        for c, x in axes.items():
            out = out.withColumn(f"_{c}", F.explode(F.sequence(F.floor((x - reach) / wide), F.floor((x + reach) / wide))))
        tile = F.struct(*(F.col(f"_{c}").alias(c) for c in axes))
        return out.withColumn("tile", tile).withColumn("home", F.col("tile") == F.col("own")).drop("own", *(f"_{c}" for c in axes))


class _Plane:
    """The places of a tile on a plane that touches the sphere there."""

    def __init__(self, rows: pa.Table, metres: float):
        self.phi, self.lam = (rows.column(c).to_numpy() for c in ("phi", "lam"))
        self.metres, self.reach = metres, 2 * sin(min(metres / EARTH, pi) / 2)
        points = np.stack((np.cos(self.phi) * np.cos(self.lam), np.cos(self.phi) * np.sin(self.lam), np.sin(self.phi)), axis=1)
        up = points.mean(axis=0)
        along = np.cross(up, np.eye(3)[np.abs(up).argmin()])
        along, across = (v / np.linalg.norm(v) for v in (along, np.cross(up, along)))
        self.x, self.y = points @ along, points @ across
        # On the plane places are closer than in space, by less than this share.
        self.slack = 2 * float((self.x**2 + self.y**2).max()) + 1e-9

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether places ``a`` and ``b`` are at most ``metres`` apart."""
        apart = (self.x[a] - self.x[b]) ** 2 + (self.y[a] - self.y[b]) ** 2
        near = apart <= (self.reach * (1 - self.slack)) ** 2
        close = np.flatnonzero(~near & (apart <= (self.reach * (1 + 1e-9)) ** 2))
        if len(close):
            a, b = (np.broadcast_to(i, apart.shape).ravel()[close] for i in (a, b))
            part = np.sin((self.phi[a] - self.phi[b]) / 2) ** 2 + np.cos(self.phi[a]) * np.cos(self.phi[b]) * np.sin((self.lam[a] - self.lam[b]) / 2) ** 2
            near.ravel()[close] = 2 * EARTH * np.arcsin(np.sqrt(np.minimum(part, 1))) <= self.metres
        return near

    def have_near(self, places: np.ndarray, others: np.ndarray, counts: np.ndarray | None = None, enough: float = 1) -> np.ndarray:
        """For each of ``places`` whether at least ``enough`` of ``others`` (each counted ``counts`` times) are near it."""
        found, left = np.zeros(len(places), bool), np.arange(len(places))
        counts = np.ones(len(others), np.int64) if counts is None else counts
        for parts in FINENESS:
            if len(left) * len(others) <= PAIRS:  # too few to be worth sorting
                found[left] = self.near(places[left][:, None], others[None, :]) @ counts >= enough
                return found
            squares = _Squares(self, others, counts, parts)
            low, high = (np.concatenate(x) for x in zip(*(squares.bounds(places[left[k : k + TOGETHER]]) for k in range(0, len(left), TOGETHER)), strict=True))
            found[left[low >= enough]] = True
            open_ = (low < enough) & (high >= enough)
            left, low = left[open_], low[open_]
        step = max(1, PAIRS // squares.most_in_row)
        for k in range(0, len(left), step):
            found[left[k : k + step]] = low[k : k + step] + squares.crossed(places[left[k : k + step]]) >= enough
        return found


class _Squares:
    """Places of a plane sorted into squares, with running totals along each row."""

    def __init__(self, plane: _Plane, others: np.ndarray, counts: np.ndarray, parts: int):
        self.plane, self.parts, self.side = plane, parts, plane.reach / parts
        column, row = (np.floor(v[others] / self.side).astype(np.int64) for v in (plane.x, plane.y))
        self.left, self.low = column.min(), row.min()
        self.wide, self.tall = column.max() - self.left + 1, row.max() - self.low + 1
        square = (row - self.low) * self.wide + column - self.left
        order = np.argsort(square, kind="stable")
        self.others, self.counts = others[order], counts[order]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(square, minlength=self.wide * self.tall))))
        self.before = np.concatenate(([0], np.cumsum(self.counts)))[self.first]
        self.most_in_row = int(np.diff(self.first[:: self.wide]).max())

    def _rows(self, places: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each row of squares that circles around ``places`` cross: where the touched squares and the whole ones within begin and end."""
        x, y = self.plane.x[places] / self.side, self.plane.y[places] / self.side
        inner, outer = (self.parts * (1 - self.plane.slack)) ** 2, (self.parts * (1 + 1e-9)) ** 2
        own = np.floor(y)
        for k in range(-self.parts - 1, self.parts + 2):
            row = own + k
            below, above = row - y, row + 1 - y
            nearest, farthest = np.maximum(np.maximum(below, -above), 0), np.maximum(-below, above)
            some = np.flatnonzero((nearest * nearest <= outer) & (row >= self.low) & (row < self.low + self.tall))
            if not len(some):
                continue
            at, start = x[some], (row[some].astype(np.int64) - self.low) * self.wide
            half = np.sqrt(outer - nearest[some] ** 2)
            within = np.sqrt(np.maximum(inner - farthest[some] ** 2, 0))
            a, d = np.floor(at - half), np.floor(at + half) + 1
            b, c = np.ceil(at - within), np.floor(at + within)
            none = (b >= c) | (farthest[some] ** 2 > inner)
            b, c = np.where(none, a, b), np.where(none, a, c)
            yield some, *(start + np.clip(v.astype(np.int64) - self.left, 0, self.wide) for v in (a, b, c, d))

    def bounds(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many are near each place at least, and at most."""
        low, high = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        for some, a, b, c, d in self._rows(places):
            low[some] += self.before[c] - self.before[b]
            high[some] += self.before[d] - self.before[a]
        return low, high

    def crossed(self, places: np.ndarray) -> np.ndarray:
        """How many near each place lie in squares that its circle crosses."""
        out = np.zeros(len(places))
        for some, a, b, c, d in self._rows(places):
            for start, end in ((a, b), (c, d)):
                start, size = self.first[start], self.first[end] - self.first[start]
                who = np.repeat(np.arange(len(some)), size)
                other = np.arange(len(who)) + np.repeat(start - np.cumsum(size) + size, size)
                near = self.plane.near(places[some[who]], self.others[other])
                out[some] += np.bincount(who[near], self.counts[other[near]], len(some))
        return out


def _links(plane: _Plane, cell: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of cells with places near each other, enough to join all cells that are linked."""
    order = np.argsort(cell, kind="stable")
    names, first = np.unique(cell[order], return_index=True)
    members = np.split(order, first[1:])
    group = np.arange(len(names))
    outer = np.array([[m[pick(v[m])] for v in (plane.x, plane.y, plane.x + plane.y, plane.x - plane.y) for pick in (np.argmin, np.argmax)] for m in members])
    box = [np.array([pick(v[m]) for m in members]) for v in (plane.x, plane.y) for pick in (np.min, np.max)]
    # Most linked cells show it at their outermost places; the others are compared in full if nothing else joins them.
    for full in (False, True):
        for k in range(len(names)):
            gaps = [np.maximum(np.maximum(low[k] - high, low - high[k]), 0) for low, high in (box[:2], box[2:])]
            for j in np.flatnonzero(gaps[0] ** 2 + gaps[1] ** 2 <= (plane.reach * (1 + 1e-9)) ** 2):
                if j < k and group[j] != group[k]:
                    small, large = sorted((members[j], members[k]), key=len)
                    if plane.have_near(small, large).any() if full else plane.near(outer[j][:, None], outer[k][None, :]).any():
                        group[group == group[j]] = group[k]
                        yield int(names[j]), int(names[k])


def density_clusters(
    df: DataFrame, key: str = "report_id", lat: str = "latitude", lon: str = "longitude", metres: float = 250.0, least: int = 5, part: float = 1 / 2500
) -> DataFrame:
    """``key``, ``cluster`` and ``core`` of every row with a valid position.

    A row is core when at least ``least`` rows, and at least ``part`` of all,
    are within ``metres`` of it, itself included.  A cluster is named by the
    smallest key of its core rows.  A row that is not core takes the smallest
    cluster near it, or null.
    """
    valid = df.where(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)).select(F.col(key), (F.radians(lat) + 0.0).alias("phi"), (F.radians(lon) + 0.0).alias("lam"))
    valid = stored(valid.withColumn(key, F.col(key).cast("long")), "positions")
    grid = _Grid(metres)
    found = valid.groupBy("phi", "lam").agg(F.count("*").alias("rows"), F.min(key).alias("low"))
    places = stored(found.withColumn("cell", grid.cell(F.col("phi"), F.col("lam"))), "places")
    cells = places.groupBy("cell").agg(F.sum("rows").alias("in_cell"))
    total = cells.agg(F.sum("in_cell")).first()[0] or 0
    enough = max(least, total * part)

    def find_cores(rows: pa.Table) -> pa.Table:
        home, core = rows.column("home").to_numpy(), rows.column("core").to_numpy().copy()
        asked = np.flatnonzero(home & ~core)
        if len(asked):
            core[asked] = _Plane(rows, metres).have_near(asked, np.arange(len(core)), rows.column("rows").to_numpy(), enough)
        return rows.select(["phi", "lam", "cell", "low"]).append_column("core", pa.array(core)).filter(pa.array(home))

    def link(rows: pa.Table) -> pa.Table:
        links = list(_links(_Plane(rows, metres), rows.column("cell").to_numpy()))
        return pa.table({c: pa.array([x[k] for x in links], pa.int64()) for k, c in enumerate("ab")})

    def join_clusters(rows: pa.Table) -> pa.Table:
        """Give places that are not core the smallest cluster near them."""
        core, home = rows.column("core").to_numpy(), rows.column("home").to_numpy()
        cluster = rows.column("cluster").fill_null(0).to_numpy().copy()
        left, known = np.flatnonzero(home & ~core), core.copy()
        plane = _Plane(rows, metres)
        for name in np.unique(cluster[core]):
            near = plane.have_near(left, np.flatnonzero(core & (cluster == name)))
            cluster[left[near]], known[left[near]] = name, True
            left = left[~near]
        out = rows.select(["phi", "lam", "core"]).append_column("cluster", pa.array(cluster, mask=~known))
        return out.filter(pa.array(home))

    counted = places.join(cells, "cell").withColumn("core", F.col("in_cell") >= enough).drop("in_cell")
    known = grid.tiles(counted).groupBy("tile").applyInArrow(find_cores, "phi double, lam double, cell long, low long, core boolean")
    known = stored(known, "checked-places")
    cores = known.where("core")
    linked = stored(grid.tiles(cores.select("phi", "lam", "cell")).groupBy("tile").applyInArrow(link, "a long, b long"), "linked-cells")
    lowest = cores.groupBy("cell").agg(F.min("low").alias("low")).join(connected_components(linked).withColumnRenamed("node", "cell"), "cell", "left")
    lowest = stored(lowest.withColumn("component", F.coalesce("component", "cell")), "core-cells")
    names = lowest.join(lowest.groupBy("component").agg(F.min("low").alias("cluster")), "component").select("cell", "cluster")
    named = known.join(names, "cell", "left").select("phi", "lam", "core", F.when(F.col("core"), F.col("cluster")).alias("cluster"))
    clustered = grid.tiles(named).groupBy("tile").applyInArrow(join_clusters, "phi double, lam double, core boolean, cluster long")
    return valid.join(clustered, ["phi", "lam"]).select(key, "cluster", "core")
