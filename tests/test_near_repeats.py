"""Near repeats against all pairs of a small table."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import near_repeats as steps
from tablewright.operators.near_repeats import near_repeats, shuffled_places


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 9, 1000, 4096])
def test_every_place_is_dealt_once(size):
    sizes, orders = np.full(size, size), set()
    for key in range(40):
        places = shuffled_places(np.arange(size), sizes, np.full(size, key, "uint64"))
        assert sorted(places) == list(range(size))
        orders.add(tuple(places))
    assert len(orders) == {1: 1, 2: 2, 3: 6}.get(size, len(orders)) and (size < 8 or len(orders) == 40)


def _events():
    """Made-up events: ``spread`` has no effect, in ``series`` each event draws others, ``busy`` fills one cell."""
    draw = random.Random(11)
    rows = [("spread", draw.randrange(12), draw.randrange(-6, 6), draw.randrange(200)) for _ in range(400)]
    for _ in range(60):
        a, o, day = draw.randrange(40), draw.randrange(-20, 20), draw.randrange(300)
        rows += [("series", a + draw.randrange(2), o - draw.randrange(2), day + draw.randrange(5)) for _ in range(3)]
    rows += [("busy", 7, 7, draw.randrange(90)) for _ in range(300)]
    return rows + [("single", 0, 0, 5), ("two", 0, 0, 5), ("two", 1, 1, 12), ("far", 0, 0, 5), ("far", 2, 0, 5)]


def test_pairs_equal_all_pairs_and_only_real_series_stand_out(spark):
    rows = _events()
    counted, low = Counter(rows), {}
    for i, row in enumerate(rows):
        low.setdefault(row, i)
    table = [(*row, n, low[row]) for row, n in counted.items()]
    schema = "kind string, cell_lat long, cell_lon long, day int, events long, low long"
    got = {r.kind: r for r in near_repeats(spark.createDataFrame(table, schema).repartition(5), "kind").collect()}
    assert set(got) == {r[0] for r in rows}
    for kind, found in got.items():
        own = [r[1:] for r in rows if r[0] == kind]
        pairs = [(max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 1, abs(a[2] - b[2]) <= 7) for a, b in combinations(own, 2)]
        near, soon = (sum(p[side] for p in pairs) for side in (0, 1))
        assert (found.events, found.near_pairs, found.pairs) == (len(own), near, sum(a and b for a, b in pairs))
        assert found.expected == (pytest.approx(near * soon / len(pairs)) if pairs else None)
    assert got["series"].p_value == 0.01
    assert got["spread"].p_value > 0.05
    assert all(got[kind].p_value == 1 for kind in ("busy", "single", "two", "far"))
    again = {r.kind: r for r in near_repeats(spark.createDataFrame(table[::-1], schema), "kind").collect()}
    assert again == got
    assert near_repeats(spark.createDataFrame([], schema), "kind").count() == 0


@pytest.mark.parametrize("at_once", [1 << 20, 1000])
def test_dealt_days_are_counted_without_a_row_for_each_event(monkeypatch, at_once):
    """A tile yields one row a deal, with the pairs of its own cells, whose neighbours reach into other tiles."""
    monkeypatch.setattr(steps, "AT_ONCE", at_once)
    draw, side = random.Random(5), steps.TILE
    cells = [(-side, -1), (-side, 0), (-side + 1, -1), (-side + 1, 0), (-1, side - 1), (-1, side), (0, side - 2), (0, side - 1), (-5, 3)]
    events = [draw.randrange(1, 40) for _ in cells]
    days, sizes, total = [3, 4, 9, 30, 31, 60], [], sum(events)
    for _ in days[1:]:
        sizes.append(draw.randrange(1, total // len(days)))
    sizes.append(total - sum(sizes))
    first = np.cumsum(events) - events
    lat, lon = zip(*cells, strict=True)
    tile = {"series": 17, "tile_lat": -1, "tile_lon": 0, "deal": 4, "last": 9, "total": total, "lat": lat, "lon": lon, "first": first, "events": events, "days": days, "sizes": sizes}
    got = pd.concat(steps._count_dealt_pairs(7, 1234)([pd.DataFrame([tile])]))
    assert list(got["deal"]) == list(range(4, 10))

    own = pd.util.hash_array(np.array([17], "uint64"))
    where, calendar = np.repeat(np.arange(len(cells)), events), np.repeat(days, sizes)
    for deal, pairs in zip(got["deal"], got["pairs"], strict=True):
        key = pd.util.hash_array(own ^ np.uint64((1234 << 32) + deal))
        day = calendar[shuffled_places(np.arange(total), np.full(total, total), np.repeat(key, total))]
        want = 0
        for (a, x), (b, y) in combinations(zip(where, day, strict=True), 2):
            (up, along), (up_b, along_b) = sorted((cells[a], cells[b]))
            counted_here = -side <= up < 0 and 0 <= along < side  # a pair belongs to the tile of its first cell
            want += counted_here and up_b - up <= 1 and abs(along_b - along) <= 1 and abs(int(x) - int(y)) <= 7
        assert pairs == want
