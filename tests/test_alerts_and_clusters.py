"""Streamed alerts and density clusters against plain versions of their rules."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablewright.functions.text import normalize_text
from tablewright.operators import density
from tablewright.operators.density import density_clusters
from tablewright.streaming import alerts
from tablewright.streaming.incidents import read_incident_stream
from tests.test_incident_rules import SCHEMA

START = dt.datetime(2024, 1, 1)


def _log():
    """Made-up reports of 50 days from three beats, with copies, corrections, late and unusable rows."""
    draw, rows = random.Random(5), []
    for i in range(1500):
        day = draw.choice([draw.randrange(50), 33, 41, 42])
        time = START + dt.timedelta(days=day, minutes=draw.choice([draw.randrange(1440), draw.randrange(300)]))
        received = time + dt.timedelta(minutes=draw.choice([0, 5, 200, 719, 720, 721, 40000]), microseconds=draw.randrange(3))
        text = draw.choice(["THEFT", " theft", "Graffiti", None if i % 9 == 0 else "THEFT"])
        shown = f"{time.month}/{time.day}/{time:%y} {time.hour}:{time.minute:02d}" if i % 50 else "unknown"
        row = (i // 2 if i % 10 == 1 else i, shown, None, 1, draw.choice(["1A", "1A", "2B", None]), None, text, None, None, None, received)
        rows += [row] * (2 if i % 20 == 0 else 1)
    return sorted(rows, key=lambda r: (r[-1], r[0]))


def _expected(rows):
    seen, out, days = defaultdict(set), [], []
    for report, shown, _, _, beat, _, text, *_, received in rows:
        text = normalize_text(text)
        if shown == "unknown" or beat is None or text is None:
            continue
        time = dt.datetime.strptime(shown, "%m/%d/%y %H:%M")
        if not dt.timedelta(0) <= received - time <= dt.timedelta(hours=12):
            continue
        days.append(time.date())
        window = time.replace(hour=time.hour // 6 * 6, minute=0)
        ids = seen[beat, text, window]
        if report in ids:
            continue
        ids.add(report)
        baseline = sum(len(seen.get((beat, text, window - dt.timedelta(days=k)), ())) for k in range(1, 29)) / 28
        limit = baseline + 3 * math.sqrt(baseline)
        if len(ids) >= 3 and len(ids) > limit and not (len(ids) - 1 >= 3 and len(ids) - 1 > limit):
            out.append((beat, text, window, len(ids), baseline, received))
    return sorted(a for a in out if (a[2].date() - min(days)).days >= 28)


@pytest.mark.parametrize("files", [2, 7])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, scratch_dir, files):
    rows = _log()
    landing, out, days, checkpoint = (os.path.join(scratch_dir, n) for n in ("landing", "alerts", "days", "ck"))
    size = -(-len(rows) // files)
    for k in range(files):
        spark.createDataFrame(rows[k * size : (k + 1) * size], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if k % 3 == 1 or k + 1 == files:  # the query is stopped and started again
            stream = read_incident_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema)
            alerts.raise_alerts(stream, out, days, checkpoint, groups=3, state_partitions=2)
    want = _expected(rows)
    assert sorted(map(tuple, alerts.read_alerts(spark, out).collect())) == want and len(want) > 5


def _distance(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    part = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, part)))


def _clusters(rows, enough):
    near = {i: [j for j, b in rows.items() if _distance(a, b) <= 250] for i, a in rows.items()}
    core = {i for i in rows if len(near[i]) >= enough}
    label = {i: i for i in core}
    while True:
        now = {i: min(label[j] for j in near[i] if j in core) for i in core}
        if now == label:
            break
        label = now
    return {i: (label[i], True) if i in core else (min((label[j] for j in near[i] if j in core), default=None), False) for i in rows}


@pytest.mark.parametrize("centre", [(38.5, -121.4), (0.0, 179.9999), (-89.999, 10.0)])
def test_density_clusters_equal_all_pairs(spark, centre):
    draw, rows = random.Random(3), {}
    wide = 1 / max(0.05, math.cos(math.radians(centre[0])))
    middles = [(draw.uniform(-0.02, 0.02), draw.uniform(-0.02, 0.02)) for _ in range(12)]
    for i in range(700):
        a, o = draw.choice(middles) if i % 4 else (draw.uniform(-0.02, 0.02), draw.uniform(-0.02, 0.02))
        lat, lon = centre[0] + a + draw.gauss(0, 0.0016), centre[1] + (o + draw.gauss(0, 0.0016)) * wide
        rows[i] = (max(-90.0, lat), lon - 360 if lon > 180 else lon)
    for i in range(700, 760):
        rows[i] = rows[5]  # one busy place
    odd = [(900, None, None), (901, 91.0, 0.0), (902, float("nan"), 0.0)]
    df = spark.createDataFrame([(i, *p) for i, p in rows.items()] + odd, "report_id long, latitude double, longitude double")
    got = {r.report_id: (r.cluster, r.core) for r in density_clusters(df.repartition(3), least=8).collect()}
    want = _clusters(rows, 8)
    assert got == want and (len({c for c, _ in want.values()}) > 3 or centre[0] < -89)
    assert density_clusters(df.where("report_id > 899")).count() == 0


@pytest.mark.parametrize(("lat", "spread"), [(38.5, 0.002), (-90.0, 60.0)])
def test_crowded_places_are_counted_without_comparing_all(monkeypatch, lat, spread):
    draw = np.random.default_rng(4)
    phi, lam = np.radians(lat + np.abs(draw.normal(0, 0.002, 6000))), np.radians(draw.normal(0, spread, 6000))
    plane = density._Plane(pa.table({"phi": phi, "lam": lam}), 250)
    every, rows = np.arange(6000), draw.integers(1, 4, 6000)
    counts = np.concatenate([plane.near(every[k : k + 500, None], every[None, :]) @ rows for k in range(0, 6000, 500)])
    compared, near = [], plane.near
    monkeypatch.setattr(density, "PAIRS", 20_000)
    monkeypatch.setattr(plane, "near", lambda a, b: compared.append(np.broadcast(a, b).size) or near(a, b))
    for enough in (1, int(np.median(counts)), int(counts.max()), int(counts.max()) + 1):
        assert (plane.have_near(every, every, rows, enough) == (counts >= enough)).all()
    assert sum(compared) < 6000 * 6000 / 20
