"""The wide file: header names, extraction by name, line audit, class ratio."""

import os

import pytest

from tablewright.operators import wide_lines
from tablewright.plans import contact as jobs
from tablewright.sources import wide
from tests.conftest import data_root
from tests.sql_check import assert_same_rows

CASES = [
    ("header_columns", jobs.HEADER_COLUMNS_SQL),
    ("wide_line_audit", jobs.WIDE_LINE_AUDIT_SQL),
    ("wide_column_profile", jobs.WIDE_COLUMN_PROFILE_SQL),
    ("rank_predictors", jobs.RANK_PREDICTORS_SQL),
    ("wide_class_ratio", jobs.WIDE_CLASS_RATIO_SQL),
    ("extract_columns_table", jobs.EXTRACT_COLUMNS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(getattr(jobs, name)(spark, d), d, sql)


def _header(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no int, line string")


def test_header_over_several_lines_with_uneven_spacing(spark):
    header = _header(spark, ["@relation x", "@attribute a integer", "@inputs a, b,c", "@inputs   d ,\te,\r", "@outputs class"])
    assert wide.header_names(header) == ["a", "b", "c", "d", "e", "class"]


def test_header_without_inputs_is_an_error(spark):
    with pytest.raises(ValueError):
        wide.header_names(_header(spark, ["@relation x", "@outputs class"]))


def test_values_follow_their_names(spark):
    names = ["a", "b", "c", "class"]
    lines = spark.createDataFrame([(1, "1,2,3,0"), (2, "4,5"), (3, "7,8,9,1\r")], "line_id long, line string")
    rows = wide.read_wide(lines, names, ["c", "a"], keep=["line_id"]).orderBy("line_id").collect()
    assert [tuple(r) for r in rows] == [(1, "3", "1"), (2, None, "4"), (3, "9", "7")]
    with pytest.raises(ValueError):
        wide.read_wide(lines, names, ["zz"])
    with pytest.raises(ValueError):
        wide.read_wide(lines, names, ["a", "a"])


def test_extraction_is_one_stage_and_pruned(spark, data_dir):
    rows = jobs.extract_rows(jobs.read_contact_lines(spark, data_dir), jobs.read_header(spark, data_dir), jobs.EXTRACTED_COLUMNS)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_audit_statuses(spark):
    lines = spark.createDataFrame(
        [(1, "1,2,3"), (2, ""), (3, "1,2"), (4, "1,2,3,4"), (5, "1, ?,3"), (6, "1,2,3"), (7, "1,2,3\r")],
        "line_id long, line string",
    )
    got = {r["line_id"]: (r["n_fields"], r["n_missing"], r["status"], r["repeat"]) for r in wide_lines.audit_lines(lines, 3).collect()}
    assert got == {
        1: (3, 0, "ok", False),
        2: (0, 0, "empty", False),
        3: (2, 0, "short", False),
        4: (4, 0, "long", False),
        5: (3, 1, "missing", False),
        6: (3, 0, "ok", True),
        7: (3, 0, "ok", False),
    }


def test_extract_columns_from_text_files(spark, scratch_dir):
    header_path = os.path.join(scratch_dir, "w.header")
    data_path = os.path.join(scratch_dir, "w.data")
    with open(header_path, "w") as f:
        f.write("@relation w\n@inputs f_0, f_1,  f_2\r\n@inputs f_3\n@outputs class\n@data\n")
    with open(data_path, "w") as f:
        f.write("a,b,c,d,1\ne,f,g,h,0\n")
    out = jobs.extract_columns(spark, data_path, header_path, ["f_3", "f_0", "class"], os.path.join(scratch_dir, "out"))
    assert sorted(tuple(r) for r in out.collect()) == [("d", "a", "1"), ("h", "e", "0")]


def test_select_columns_by_name(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "`PSSM_r1_-4_F` int, b string, c double")
    assert _selected(df, ["c", "PSSM_r1_-4_F"]) == [(2.0, 1)]
    with pytest.raises(ValueError):
        wide.select_columns(df, ["nope"])
    with pytest.raises(ValueError):
        wide.select_columns(df, ["b", "b"])


def _selected(df, names):
    return [tuple(r) for r in wide.select_columns(df, names).collect()]


def test_read_wide_files_names_every_field(spark, scratch_dir):
    header_path = os.path.join(scratch_dir, "h.txt")
    data_path = os.path.join(scratch_dir, "d.txt")
    with open(header_path, "w") as f:
        f.write("@inputs a, b\n@outputs class\n")
    with open(data_path, "w") as f:
        f.write("1,2,0\n3\n")
    df = wide.read_wide_files(spark, data_path, header_path)
    assert df.columns == ["a", "b", "class"]
    assert sorted(tuple(r) for r in df.collect()) == [("1", "2", "0"), ("3", None, None)]
