"""Forecasts, value patterns and calibrated probabilities against plain versions of their rules."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tablewright.functions.text import normalize_text
from tablewright.operators import forecasts
from tablewright.plans import calibration
from tablewright.plans import incidents as jobs

FIRST = dt.date(2024, 1, 1)


def test_forecast_follows_its_formula(spark):
    draw = random.Random(2)
    counts = {(g, d): 1 + draw.randrange(n) for g, n in (("a", 9), ("b", 2)) for d in range(100) if draw.random() < 0.7}
    counts |= {("new", 90): 4, ("a", 99): 3}
    rows = [(g, FIRST + dt.timedelta(d), n) for (g, d), n in counts.items()]
    daily = spark.createDataFrame(rows, "name string, day date, reports long")
    got = {(r.name, (r.day - FIRST).days): (r.expected, r.reports) for r in forecasts.forecast_days(daily, "name", half_life=30).collect()}
    assert set(got) == set(itertools.product(("a", "b", "new"), range(72, 128)))
    for (g, d), (expected, actual) in got.items():
        origin = 71 if d < 100 else 99
        weight = {e: 0.5 ** ((origin - e) / 30) for e in range(origin + 1)}
        level = sum(counts.get((g, e), 0) * w for e, w in weight.items()) / sum(weight.values())

        def mean(days, weight=weight):
            return sum(counts.get((x, e), 0) * weight[e] for x in ("a", "b", "new") for e in days) / sum(weight[e] for e in days)

        season = mean([e for e in weight if e % 7 == d % 7]) / mean(list(weight))
        assert math.isclose(expected, level * season, rel_tol=1e-9, abs_tol=1e-12)
        assert actual == (counts.get((g, d), 0) if d < 100 else None)
    assert forecasts.forecast_days(daily.where("false"), "name").count() == 0


def test_forecast_of_incidents_beats_last_week(spark, data_dir):
    got = jobs.forecast_incidents(spark, data_dir).toPandas()
    last = got.loc[got["reports"].notna(), "day"].max()
    log = jobs.read_incidents(spark, data_dir).select("report_id", "received_at", "crimedescr", F.to_date(jobs.parse_incident_time("cdatetime")).alias("day")).toPandas()
    log = log.sort_values("received_at").drop_duplicates("report_id", keep="last").dropna(subset=["day"])
    log = log[[d <= r.date() for d, r in zip(log["day"], log["received_at"], strict=True)]]
    counts = Counter(zip(map(normalize_text, log["crimedescr"]), log["day"], strict=True))
    tests = got[got["reports"].notna()]
    assert len(got) == 2 * len(tests) and log["day"].max() == last
    error = before = 0.0
    for r in tests.itertuples():
        assert r.reports == counts[r.description, r.day] and r.expected >= 0
        week = 7 * -(-((r.day - last).days + 28) // 7)
        error += (r.expected - r.reports) ** 2
        before += (counts[r.description, r.day - dt.timedelta(week or 7)] - r.reports) ** 2
    assert error < before


def test_patterns_equal_a_plain_count(spark, data_dir):
    log = jobs.read_incidents(spark, data_dir).select("report_id", "received_at", "crimedescr", "beat", jobs.parse_incident_time("cdatetime").alias("time")).toPandas()
    log = log.sort_values("received_at").drop_duplicates("report_id", keep="last").dropna(subset=["beat", "time"])
    rows = [(normalize_text(r.crimedescr), r.beat, r.time.isoweekday(), r.time.hour // 6 * 6) for r in log.itertuples()]
    rows = [r for r in rows if r[0]]
    counts = Counter(tuple(v if k in fixed else None for k, v in enumerate(r)) for r in rows for n in (1, 2, 3, 4) for fixed in itertools.combinations(range(4), n))
    want = {}
    for pattern, n in counts.items():
        fixed = [k for k in range(4) if pattern[k] is not None]
        if len(fixed) > 1 and n >= 10:
            share = math.prod(counts[tuple(pattern[k] if k == j else None for k in range(4))] / len(rows) for j in fixed)
            if n > len(rows) * share + 3 * math.sqrt(len(rows) * share):
                want[pattern] = (n, round(len(rows) * share, 6))
    got = {tuple(r[:4]): (r.reports, round(r.expected, 6)) for r in jobs.incident_patterns(spark, data_dir).collect()}
    assert got == want and want


def test_probabilities_hold_on_other_rows(spark, small_dir):
    rows = calibration.calibrate_scores(spark, small_dir).toPandas().sort_values("score")
    n, p = len(rows), rows["probability"]
    assert p.between(0, 1).all() and p.is_monotonic_increasing and rows.groupby("score")["probability"].nunique().max() == 1
    assert abs(p.mean() - rows["class"].mean()) <= 3 / math.sqrt(n)
    error, raw = (((x - rows["class"]) ** 2).mean() for x in (p, rows["score"].clip(0, 1)))
    assert error <= min(raw + 0.01, 0.21 + 1 / math.sqrt(n))
    table = calibration.reliability(spark.createDataFrame(rows), "class").collect()
    assert sum(r.rows for r in table) == n and all(r.step <= 10 * r.expected + 1e-9 <= r.step + 1 + 1e-6 for r in table)
