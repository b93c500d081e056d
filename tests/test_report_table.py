"""The stored report table: merges, merges that stopped halfway, and what stays on disk."""

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from tablewright.operators import versions
from tablewright.plans import incidents as jobs
from tablewright.streaming import incidents as streams
from tests.test_incident_rules import SCHEMA, _row


def _reports(spark, ids, day, description):
    # Reports made up for the test.
    return spark.createDataFrame([_row(i, dt.datetime(2024, 1, day), description, "1/1/24 1:00") for i in ids], SCHEMA)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_merge_stopped_halfway_loses_nothing_and_completes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reports")
    old, new = _reports(spark, range(40), 1, "THEFT"), _reports(spark, range(20, 60), 2, "BURGLARY")
    jobs.store_report_table(old, path, buckets=4)
    written = jobs.upsert_reports(spark, path, new, buckets=4)
    assert sorted(written) == [0, 1, 2, 3]
    for bucket in (1, 3):  # as if the merge had stopped before these buckets were in place
        shutil.rmtree(written[bucket])
    spark.catalog.refreshByPath(path)
    kept = {r["report_id"] for r in jobs.read_report_table(spark, path).collect()}
    assert set(range(40)) <= kept
    jobs.upsert_reports(spark, path, new, buckets=4)
    want = versions.latest_versions(old.unionByName(new), versions_col=None)
    assert _rows(jobs.read_report_table(spark, path)) == _rows(want)


def test_merge_into_an_empty_table_and_of_an_empty_batch(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reports")
    jobs.store_report_table(_reports(spark, [1], 1, "THEFT").limit(0), path, buckets=4)
    batch = _reports(spark, range(5), 1, "THEFT")
    assert jobs.read_report_table(spark, path, batch.schema).count() == 0
    jobs.upsert_reports(spark, path, batch, buckets=4)
    assert jobs.upsert_reports(spark, path, batch.limit(0), buckets=4) == {}
    assert _rows(jobs.read_report_table(spark, path)) == _rows(batch)


def test_streamed_merges_leave_two_versions_of_a_bucket(spark, scratch_dir):
    landing, path = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "reports")
    for day in range(1, 6):
        _reports(spark, [1, 2], day, f"DAY {day}").coalesce(1).write.mode("append").parquet(landing)
    stream = streams.read_incident_stream(spark, landing, SCHEMA if not isinstance(SCHEMA, str) else _reports(spark, [1], 1, "").schema)
    streams.ingest_reports(stream, path, os.path.join(scratch_dir, "ck"), buckets=1)
    assert len(glob.glob(f"{path}/{jobs.BUCKET_COL}=0/{jobs.VERSION_COL}=*")) == 2
    got = jobs.read_report_table(spark, path).select("report_id", "crimedescr").orderBy("report_id").collect()
    assert [tuple(r) for r in got] == [(1, "DAY 5"), (2, "DAY 5")]


def test_every_version_is_stored_densely_packed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reports")
    jobs.store_report_table(_reports(spark, range(40), 1, "THEFT"), path, buckets=2)
    jobs.upsert_reports(spark, path, _reports(spark, range(20, 60), 2, "BURGLARY"), buckets=2)
    files = glob.glob(f"{path}/*/*/*.parquet")
    assert len(files) >= 4 and all(".zstd." in f for f in files)
