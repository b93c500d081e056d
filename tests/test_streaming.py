"""Streaming jobs over small landed files, stopped and restarted on their checkpoints."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tablewright.operators import counting, quality, ranking, versions
from tablewright.plans import incidents as batch_jobs
from tablewright.streaming import incidents as streams
from tests.test_incident_rules import SCHEMA, _row


def _log(spark):
    # A small incident log made up for the test: copies, a correction, a late copy, bad rows.
    t = [dt.datetime(2024, 1, d) for d in range(1, 8)]
    rows = [
        _row(1, t[0], "THEFT", "1/1/24 1:00"),
        _row(1, t[0], "THEFT", "1/1/24 1:00"),
        _row(2, t[1], "GRAFFITI", "1/2/24 13:30"),
        _row(3, t[1], None, "1/2/24 13:45"),
        _row(4, t[2], "THEFT", "bad"),
        _row(1, t[3], "BURGLARY", "1/1/24 1:00"),  # a correction of report 1
        _row(1, t[0], "THEFT", "1/1/24 1:00"),  # a late copy
        _row(5, t[4], "THEFT", "3/10/24 2:30"),
        _row(2, t[5], "GRAFFITI", "1/2/24 13:30"),
        _row(6, t[6], "  ", None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _run_twice(spark, scratch_dir, run):
    log = _log(spark)
    landing = os.path.join(scratch_dir, "landing")
    early = F.col("received_at") < F.lit(dt.datetime(2024, 1, 4))
    _land(log.where(early), landing)
    run(streams.read_incident_stream(spark, landing, log.schema))
    _land(log.where(~early), landing)
    run(streams.read_incident_stream(spark, landing, log.schema))
    return log


def _same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_running_counts_resume(spark, scratch_dir):
    out, ck = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ck")
    log = _run_twice(spark, scratch_dir, lambda s: streams.count_descriptions(s, out, ck))
    _same(spark.read.parquet(out), counting.count_by_category(log, "crimedescr"))


def test_hour_totals_and_ranking_resume(spark, scratch_dir):
    totals, ck1 = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "ck1")
    log = _run_twice(spark, scratch_dir, lambda s: streams.total_hours(s, totals, ck1))
    _same(spark.read.parquet(totals), counting.count_by_hour(log))
    ranked, ck2 = os.path.join(scratch_dir, "ranked"), os.path.join(scratch_dir, "ck2")
    landing2 = os.path.join(scratch_dir, "second")
    os.makedirs(landing2)
    _run_twice(spark, landing2, lambda s: streams.rank_busiest_hours(s, ranked, ck2))
    _same(spark.read.parquet(ranked), ranking.rank_hours(counting.count_by_hour(log)))


def test_top_descriptions_resume(spark, scratch_dir):
    out, ck = os.path.join(scratch_dir, "top"), os.path.join(scratch_dir, "ck")
    log = _run_twice(spark, scratch_dir, lambda s: streams.rank_top_descriptions(s, out, ck, top=2))
    counts = counting.count_by_category(log, "crimedescr").where("crimedescr IS NOT NULL")
    _same(spark.read.parquet(out), ranking.top_with_ties(counts, "count", 2).select("crimedescr", "count", "rank"))


def test_ingest_keeps_current_versions(spark, scratch_dir):
    table, ck = os.path.join(scratch_dir, "reports"), os.path.join(scratch_dir, "ck")
    log = _run_twice(spark, scratch_dir, lambda s: streams.ingest_reports(s, table, ck, buckets=4))
    _same(batch_jobs.read_report_table(spark, table), versions.latest_versions(log, versions_col=None))


def test_validation_across_batches(spark, scratch_dir):
    clean, failed, ck = (os.path.join(scratch_dir, n) for n in ("clean", "quarantine", "ck"))
    log = _run_twice(spark, scratch_dir, lambda s: streams.validate_reports(s, clean, failed, ck))
    got = streams.read_validated(spark, clean, failed)
    assert got.columns == ["report_id", "received_at", "status"]
    _same(got, quality.quarantine_status(log))
    statuses = sorted(r["status"] for r in got.where(F.col("report_id") == 1).collect())
    assert statuses == ["ok", "ok", "repeat", "repeat"]


def test_continuous_trigger_resumes_after_stop(spark, scratch_dir):
    out, ck = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ck")

    def run(stream):
        query = streams.count_descriptions(stream, out, ck, every="1 second")
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    log = _run_twice(spark, scratch_dir, run)
    _same(spark.read.parquet(out), counting.count_by_category(log, "crimedescr"))


def test_state_partitions_apply_to_the_query_only(spark, scratch_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out, ck = os.path.join(scratch_dir, "hours"), os.path.join(scratch_dir, "ck")
    log = _run_twice(spark, scratch_dir, lambda s: streams.total_hours(s, out, ck, state_partitions=2))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    _same(spark.read.parquet(out), counting.count_by_hour(log))
    state = os.path.join(ck, "state", "0")
    assert sorted(p for p in os.listdir(state) if p.isdigit()) == ["0", "1"]


def test_validated_keys_are_kept_on_disk(spark, scratch_dir):
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    clean, failed, ck = (os.path.join(scratch_dir, n) for n in ("clean", "quarantine", "ck"))
    _run_twice(spark, scratch_dir, lambda s: streams.validate_reports(s, clean, failed, ck, state_partitions=1))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
    assert any(name.endswith((".zip", ".changelog")) for name in os.listdir(os.path.join(ck, "state", "0", "0")))
