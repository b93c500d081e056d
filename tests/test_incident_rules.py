"""Hand-made incident rows for the parsing, ranking, normalising, versioning and validation rules."""

import datetime as dt

from pyspark.sql import functions as F

from tablewright.functions.incident_time import hour_of_incident, parse_incident_time
from tablewright.functions.text import normalize_text
from tablewright.operators import counting, quality, ranking, versions

SCHEMA = (
    "report_id bigint, cdatetime string, address string, district int, beat string, grid int, "
    "crimedescr string, ucr_ncic_code int, latitude double, longitude double, received_at timestamp"
)


def test_time_text_rules(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        texts = [
            ("3/10/24 2:30", dt.datetime(2024, 3, 10, 2, 30)),  # daylight-saving gap keeps hour 2
            ("12/31/24 23:59", dt.datetime(2024, 12, 31, 23, 59)),
            ("03/07/24 04:05", dt.datetime(2024, 3, 7, 4, 5)),
            ("2/29/24 1:00", dt.datetime(2024, 2, 29, 1, 0)),
            ("2/29/23 1:00", None),
            ("2/30/24 1:00", None),
            ("13/45/24 25:61", None),
            ("00/00/00 0:00", None),
            ("3/7/24 24:00", None),
            ("3/7/24 1:60", None),
            ("3/7/24 14:5", None),
            (" 3/7/24 14:05", None),
            ("3/7/24 14:05 ", None),
            ("2024-03-07 14:05:00", None),
            ("3/7/2024 1:00", None),
            ("", None),
            ("unknown", None),
            (None, None),
        ]
        df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
        got = df.select(parse_incident_time("t").alias("ts"), hour_of_incident("t").alias("h")).collect()
        for (text, want), row in zip(texts, got):
            assert row["ts"] == want, text
            assert row["h"] == (want.hour if want else None), text
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_top_with_ties_keeps_every_tied_row(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 3), ("e", 1)], "k string, n long")
    top1 = {(r["k"], r["rank"]) for r in ranking.top_with_ties(df, "n", 1).collect()}
    assert top1 == {("a", 1), ("b", 1)}
    top3 = {(r["k"], r["rank"]) for r in ranking.top_with_ties(df, "n", 3).collect()}
    assert top3 == {("a", 1), ("b", 1), ("c", 3), ("d", 3)}
    assert ranking.top_with_ties(df.where("n > 100"), "n", 3).count() == 0


def test_rank_hours_orders_unknown_last(spark):
    totals = spark.createDataFrame([(None, 50), (3, 10), (1, 10), (7, 4)], "hour int, total long")
    rows = [tuple(r) for r in ranking.rank_hours(totals).collect()]
    assert rows == [(1, 10, 1), (3, 10, 1), (7, 4, 3), (None, 50, None)]


def test_normal_form():
    # Variant spellings made up for the test.
    assert normalize_text("  vehicle collision –  no injury ") == "VEHICLE COLLISION - NO INJURY"
    assert normalize_text("GRAFFITI—TAG") == "GRAFFITI-TAG"
    assert normalize_text("   ") is None
    assert normalize_text(None) is None
    assert normalize_text("ＧＲＡＦＦＩＴＩ") == "GRAFFITI"  # full-width letters


def test_normalized_counts_and_variants(spark):
    rows = [("Graffiti",), ("GRAFFITI",), ("graffiti ",), ("GRAFFITI",), (None,), ("  ",), ("THEFT",)]
    df = spark.createDataFrame(rows, "crimedescr string")
    got = {r["description"]: (r["count"], r["variants"]) for r in counting.count_by_normal_form(df, "crimedescr").collect()}
    assert got == {"GRAFFITI": (4, 3), None: (2, 0), "THEFT": (1, 1)}


def _row(rid, received, desc="THEFT", time_text="1/2/24 3:04"):
    # An incident row made up for the test.
    return (rid, time_text, "1 A ST", 1, "1A", 10, desc, 100, 38.5, -121.4, received)


def test_latest_versions_and_idempotent_merge(spark):
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    log = spark.createDataFrame(
        [_row(1, t1, "A"), _row(1, t1, "A"), _row(1, t2, "B"), _row(2, t3, "C"), _row(3, t1, None)], SCHEMA
    )
    latest = {r["report_id"]: (r["crimedescr"], r["versions"]) for r in versions.latest_versions(log).collect()}
    assert latest == {1: ("B", 2), 2: ("C", 1), 3: (None, 1)}

    target = versions.latest_versions(log.where("received_at < '2024-01-02'"), versions_col=None)
    batch = log.where("received_at >= '2024-01-02'").unionByName(spark.createDataFrame([_row(3, t1, "old")], SCHEMA).where("false"))
    once = versions.merge_latest(target, batch)
    twice = versions.merge_latest(once, batch)
    want = {r["report_id"]: r["crimedescr"] for r in versions.latest_versions(log, versions_col=None).collect()}
    assert {r["report_id"]: r["crimedescr"] for r in once.collect()} == want
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    older = versions.merge_latest(once, spark.createDataFrame([_row(1, t1, "stale")], SCHEMA))
    assert {r["report_id"]: r["crimedescr"] for r in older.collect()}[1] == "B"


def test_quarantine_statuses_and_large_copy_group(spark):
    t = dt.datetime(2024, 5, 1)
    rows = [_row(1, t)] * 5 + [_row(2, t, None), _row(3, t, "  "), _row(4, t, "X", "bad"), _row(5, t, "Y")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["report_id"], r["status"]) for r in quality.quarantine_status(df).collect())
    assert got == sorted(
        [(1, "ok")] + [(1, "repeat")] * 4 + [(2, "no_description"), (3, "no_description"), (4, "bad_time"), (5, "ok")]
    )
    # A copy group larger than one output chunk is re-emitted in full.
    many = spark.range(3).select(F.lit(7).alias("k"), F.lit(150_000).alias("n"))
    out = quality.expand_counts(many, "n", ["k"], chunk=65536)
    assert out.count() == 3 * 150_000


def test_parse_datetime_with_a_pattern(spark):
    import pytest

    from tablewright.operators import datetimes

    df = spark.createDataFrame([("2024-03-10 02:30",), ("2024-02-30 01:00",), (None,)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        loose = datetimes.parse_datetime(df, "t", "yyyy-MM-dd HH:mm", strict=False, out_col="ts")
        got = [r["ts"] for r in loose.collect()]
        assert got == [dt.datetime(2024, 3, 10, 2, 30), None, None]
        hours = [r["hour"] for r in datetimes.hour_of_day(loose, "ts").collect()]
        assert hours == [2, None, None]
        with pytest.raises(Exception):
            datetimes.parse_datetime(df, "t", "yyyy-MM-dd HH:mm").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_busiest_hours_operator_top(spark):
    rows = [(t,) for t in ["1/1/24 1:00"] * 3 + ["1/1/24 2:00"] * 3 + ["1/1/24 3:00", "bad", None]]
    df = spark.createDataFrame(rows, "cdatetime string")
    top = sorted(tuple(r) for r in ranking.busiest_hours(df, top=1).collect())
    assert top == [(1, 3, 1), (2, 3, 1)]
    full = [tuple(r) for r in ranking.busiest_hours(df).collect()]
    assert full == [(1, 3, 1), (2, 3, 1), (3, 1, 3), (None, 2, None)]
