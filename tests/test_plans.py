"""Physical-plan properties: pruned scans, map-side aggregation, single scans, no Python in the hot path."""

import pytest

from tablewright.plans import classification, contact, incidents


def _executed(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_description_counts_read_one_column_and_combine_map_side(spark, data_dir):
    plan = _planned(incidents.count_by_description(spark, data_dir))
    assert "ReadSchema: struct<crimedescr:string>" in plan
    assert "partial_count" in plan


def test_busiest_hours_scans_once(spark, data_dir):
    plan = _executed(incidents.busiest_hours(spark, data_dir))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<cdatetime:string>" in plan


def test_validation_scans_and_shuffles_the_log_once(spark, data_dir):
    from tablewright.operators import quality

    log = incidents.read_incidents(spark, data_dir)
    plan = _executed(quality.quarantine_status(log))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_current_versions_combine_before_the_shuffle(spark, data_dir):
    plan = _planned(incidents.latest_incident_versions(spark, data_dir))
    assert "partial_max_by" in plan or "partial_any_value" in plan


@pytest.mark.parametrize(
    "job",
    [
        incidents.count_by_description,
        incidents.busiest_hours,
        incidents.top_descriptions,
        incidents.busiest_hour_per_description,
        incidents.latest_incident_versions,
        incidents.incident_quarantine,
        incidents.approx_top_descriptions,
        contact.wide_line_audit,
        contact.wide_class_ratio,
        classification.undersample,
        classification.balanced_split,
        classification.assemble_features,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, data_dir, job):
    plan = _planned(job(spark, data_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_normal_form_runs_on_distinct_spellings_only(spark, data_dir):
    plan = _planned(incidents.count_by_description_normalized(spark, data_dir))
    python_at = plan.index("ArrowEvalPython")
    # The Python step sits above an aggregation that reduced the log to one row per spelling.
    assert "HashAggregate" in plan[python_at:]


def test_label_filter_is_pushed_into_the_scan(spark, data_dir):
    plan = _planned(classification.filter_class(spark, data_dir))
    assert "PushedFilters: [IsNotNull(class), EqualTo(class,1)]" in plan
