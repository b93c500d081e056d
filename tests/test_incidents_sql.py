"""Incident jobs against their SQL statements, at sf0.01 and on the table copy with odd rows."""

import os

import pytest

from tablewright.plans import incidents as jobs
from tests.conftest import data_root
from tests.sql_check import assert_same_rows

CASES = [
    ("count_by_description", jobs.COUNT_BY_DESCRIPTION_SQL),
    ("parse_datetime", jobs.PARSE_DATETIME_SQL),
    ("hour_of_day", jobs.HOUR_OF_DAY_SQL),
    ("count_by_hour", jobs.COUNT_BY_HOUR_SQL),
    ("top_hours", jobs.TOP_HOURS_SQL),
    ("hourly_counts_by_description", jobs.HOURLY_COUNTS_BY_DESCRIPTION_SQL),
    ("busiest_hour_per_description", jobs.BUSIEST_HOUR_PER_DESCRIPTION_SQL),
    ("top_descriptions", jobs.TOP_DESCRIPTIONS_SQL),
    ("latest_incident_versions", jobs.LATEST_INCIDENT_VERSIONS_SQL),
    ("count_by_description_latest", jobs.COUNT_BY_DESCRIPTION_LATEST_SQL),
    ("incident_quarantine", jobs.INCIDENT_QUARANTINE_SQL),
    ("incident_hotspots", jobs.INCIDENT_HOTSPOTS_SQL),
    ("write_csv", jobs.WRITE_CSV_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, name, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_busiest_hours_order(spark, data_dir):
    assert_same_rows(jobs.busiest_hours(spark, data_dir), data_dir, jobs.BUSIEST_HOURS_SQL, ordered=True)


def test_counts_sum_to_rows(spark, data_dir):
    n = jobs.read_incidents(spark, data_dir).count()
    assert jobs.count_by_description(spark, data_dir).groupBy().sum("count").first()[0] == n
    assert jobs.count_by_hour(spark, data_dir).groupBy().sum("total").first()[0] == n
    assert jobs.count_by_description_normalized(spark, data_dir).groupBy().sum("count").first()[0] == n
    reports = jobs.read_incidents(spark, data_dir).select("report_id").distinct().count()
    assert jobs.count_by_description_latest(spark, data_dir).groupBy().sum("count").first()[0] == reports


def test_sketches_within_bounds(spark, data_dir):
    log = jobs.read_incidents(spark, data_dir)
    exact_desc = log.where("crimedescr IS NOT NULL").select("crimedescr").distinct().count()
    exact_reports = log.select("report_id").distinct().count()
    est_desc = jobs.approx_distinct_descriptions(spark, data_dir).first()[0]
    est_reports = jobs.approx_distinct_reports(spark, data_dir).first()[0]
    assert abs(est_desc - exact_desc) <= 0.05 * exact_desc
    assert abs(est_reports - exact_reports) <= 0.02 * exact_reports

    counts = {r[0]: r[1] for r in jobs.count_by_description(spark, data_dir).where("crimedescr IS NOT NULL").collect()}
    n = sum(counts.values())
    top = jobs.approx_top_descriptions(spark, data_dir).collect()
    assert len(top) <= 10
    for row in top:
        assert abs(row["est_count"] - counts[row["crimedescr"]]) <= 0.001 * n
    tenth = sorted(counts.values(), reverse=True)[9]
    returned = {r["crimedescr"] for r in top}
    for desc, c in counts.items():
        if c > tenth + 0.002 * n:
            assert desc in returned
