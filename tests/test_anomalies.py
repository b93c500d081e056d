"""Hot map cells and daily spikes on small tables made up for the test."""

import datetime as dt

from tablewright.operators import anomalies
from tablewright.plans import incidents as jobs


def test_cells_without_contrast_have_no_score(spark):
    rows = [(38.501, -121.501), (38.601, -121.601), (None, 1.0), (float("nan"), 1.0), (91.0, 1.0)]
    got = anomalies.hot_cells(spark.createDataFrame(rows, "latitude double, longitude double")).collect()
    assert sorted((r["cell_lat"], r["cell_lon"], r["reports"], r["z"]) for r in got) == [
        (7700, -24301, 1, None), (7720, -24321, 1, None),
    ]


def test_spikes_against_the_four_weeks_before(spark):
    first = dt.date(2024, 1, 1)
    days = {0: 7, 10: 7, 27: 50, 28: 13, 40: 5, 80: 4, 120: 5}  # day number: reports
    rows = [("THEFT", first + dt.timedelta(d), n) for d, n in days.items()]
    got = anomalies.daily_spikes(spark.createDataFrame(rows, "description string, day date, reports long"), "description")
    want = []
    for d, n in days.items():
        baseline = sum(m for e, m in days.items() if d - 28 <= e < d) / 28
        if d >= 28 and n >= 5 and n > baseline + 3 * baseline**0.5:
            want.append(("THEFT", first + dt.timedelta(d), n, baseline))
    assert sorted(map(tuple, got.collect())) == want
    assert len(want) == 2


def test_spikes_of_the_log_match_a_plain_count(spark, data_dir):
    import collections

    from tablewright.functions.text import normalize_text

    parsed = {(r["report_id"], r["received_at"]): r["occurred"] for r in jobs.parse_datetime(spark, data_dir).collect()}
    counts = collections.Counter()
    for r in jobs.latest_incident_versions(spark, data_dir).select("report_id", "received_at", "crimedescr").collect():
        occurred = parsed[r["report_id"], r["received_at"]]
        if occurred is not None and r["crimedescr"] is not None:
            counts[r["crimedescr"], occurred.date()] += 1
    forms = {d: normalize_text(d) for d in {d for d, _ in counts}}
    daily = collections.Counter()
    for (d, day), n in counts.items():
        if forms[d] is not None:
            daily[forms[d], day] += n
    start = min(day for _, day in daily) + dt.timedelta(28)
    want = set()
    for (d, day), n in daily.items():
        baseline = sum(daily.get((d, day - dt.timedelta(i)), 0) for i in range(1, 29)) / 28
        if n >= 5 and day >= start and n > baseline + 3 * baseline**0.5:
            want.add((d, day, n, round(baseline, 9)))
    got = [(r[0], r[1], r[2], round(r[3], 9)) for r in jobs.incident_spikes(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want
