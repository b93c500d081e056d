"""Rows that once were lost, changed or stopped a job.  All values are made up for the tests."""

import os

import pytest

from tablewright.functions import parse_incident_time
from tablewright.operators import sketches, versions, wide_lines
from tablewright.plans import classification, incidents
from tablewright.sources import csv_files
from tablewright.streaming import incidents as streams
from tests.conftest import data_root


def test_times_with_a_last_line_terminator_are_unknown(spark):
    texts = ["3/7/24 14:05" + end for end in ("", "\n", "\r", "\u0085", " ")]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_incident_time("t").alias("t")).collect()
    assert [r.t is None for r in got] == [False, True, True, True, True]


@pytest.mark.parametrize("kind", ["ok", "failing"])
def test_quarantine_with_one_empty_table(spark, tmp_path, kind):
    log = incidents.read_incidents(spark, os.path.join(data_root(), "sf0.001"))
    statuses = incidents.incident_quarantine(spark, os.path.join(data_root(), "sf0.001"))
    wanted = statuses.where("status = 'ok'" if kind == "ok" else "status NOT IN ('ok', 'repeat')").select("report_id", "received_at")
    log.join(wanted, ["report_id", "received_at"], "left_semi").dropDuplicates(["report_id", "received_at"]).select(log.columns).write.parquet(str(tmp_path / "incident_reports.parquet"))
    rows = spark.read.parquet(str(tmp_path / "incident_reports.parquet")).count()
    got = incidents.incident_quarantine(spark, str(tmp_path))
    assert got.count() == rows > 0 and got.where("status = 'ok'").count() == (rows if kind == "ok" else 0)


def test_stored_validation_without_rows_reads_as_empty(spark, tmp_path):
    for name in ("clean", "failed"):
        os.mkdir(tmp_path / name)
    assert streams.read_validated(spark, str(tmp_path / "clean"), str(tmp_path / "failed")).count() == 0


def test_text_survives_every_csv_path(spark, tmp_path):
    rows = [('say "x", ok', 1), ("two\nlines", 2), (None, 3), ("", 4)]
    df = spark.createDataFrame(rows, "text string, n int")
    csv_files.write_csv(df, str(tmp_path / "two"))
    assert {tuple(r) for r in csv_files.read_typed_csv(spark, str(tmp_path / "two"), df.schema).collect()} == set(rows)
    imported = csv_files.import_csv(spark, str(tmp_path / "two"), "edge_rows", str(tmp_path / "table"))
    assert {tuple(r) for r in imported.collect()} == set(rows)
    one = df.select("text")
    csv_files.write_csv(one, str(tmp_path / "one"))
    assert {r.text for r in csv_files.read_csv_exact(spark, str(tmp_path / "one"), one.schema).collect()} == {r[0] for r in rows}


def test_empty_text_is_a_distinct_value_and_impossible_errors_are_refused(spark):
    df = spark.createDataFrame([("",), ("A",), (None,)], "t string")
    assert sketches.approx_distinct(df, "t", 0.05, "n").first().n == 2
    with pytest.raises(ValueError):
        sketches.hll_log_k(0.001)


def test_rows_to_fit_have_one_layout_however_they_were_stored(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/pair_features.parquet")
    layouts = [classification.spread_by_key(rows.repartition(n), "row_id") for n in (1, 8)]
    one, eight = (df.rdd.glom().map(lambda part: [r.row_id for r in part]).collect() for df in layouts)
    assert one == eight


def test_partitions_to_fit_grow_with_the_rows(spark, monkeypatch):
    rows = spark.range(4000).withColumnRenamed("id", "row_id")
    assert classification.spread_by_key(rows, "row_id").rdd.getNumPartitions() == 16
    monkeypatch.setattr(classification, "FIT_ROWS", 100)
    assert classification.spread_by_key(rows, "row_id").rdd.getNumPartitions() == 40


def test_current_rows_need_one_exchange(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "report_id long, received_at int, v string")
    current = versions.latest_versions(df, versions_col=None)
    assert sorted(r.v for r in current.collect()) == ["b", "c"]
    assert current._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2


def test_a_text_on_half_of_all_lines_is_marked_as_repeated(spark):
    lines = spark.range(2000).selectExpr("id AS line_id", "if(id % 2 = 0, '', concat(id, ',1')) AS line")
    repeated = wide_lines.audit_lines(lines, 2).where("repeat")
    assert repeated.count() == 999 and repeated.where("line_id % 2 = 1 OR line_id = 0").count() == 0
