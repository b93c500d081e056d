"""CSV folders that read back exactly, typed reads with a header check, imports into named tables."""

import datetime as dt
import os

import pytest

from tablewright.sources import csv_files

SCHEMA = "id int, s string, x double, n int, ts timestamp"


def test_round_trip_keeps_odd_text(spark, scratch_dir):
    # Odd strings made up for the test: empty text, spaces, separators, quotes, line breaks, Unicode.
    rows = [
        (1, "", 1.0 / 3, None, dt.datetime(2024, 3, 10, 2, 30, 0, 123456)),
        (2, None, float("nan"), 5, None),
        (3, "  padded  ", -0.0, 0, dt.datetime(2024, 1, 1)),
        (4, 'x,"y"', 1e-300, -1, dt.datetime(2025, 2, 3, 4, 5, 6, 7)),
        (5, "line\nbreak\r\nand cr\r", 2.5, 7, None),
        (6, "é – 漢字", 1e300, 8, None),
        (7, "\\N", 0.1, 9, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(scratch_dir, "csv")
    csv_files.write_csv(df, path)
    csv_files.write_csv(df, path)  # replacing, not appending
    back = csv_files.read_csv_exact(spark, path, df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as f:
                assert f.readline().strip() == "id,s,x,n,ts"


def test_typed_read_nulls_bad_numbers_and_checks_header(spark, scratch_dir):
    good = os.path.join(scratch_dir, "good.csv")
    with open(good, "w") as f:
        f.write('a,b\n" x ",1\n"?",H\n,\n"",3\n')
    df = csv_files.read_typed_csv(spark, good, "a string, b int")
    assert [tuple(r) for r in df.collect()] == [(" x ", 1), ("?", None), (None, None), ("", 3)]
    swapped = os.path.join(scratch_dir, "swapped.csv")
    with open(swapped, "w") as f:
        f.write("b,a\n1,x\n")
    with pytest.raises(Exception):
        csv_files.read_typed_csv(spark, swapped, "a string, b int").collect()


def test_import_infers_types_and_reads_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w") as f:
        f.write('id,code,when,x\n1,"007","3/7/24 14:05",1.5\n2,"x","",\n')
    table = csv_files.import_csv(spark, path, "imported_rows", os.path.join(scratch_dir, "tbl"))
    assert [f.dataType.simpleString() for f in table.schema.fields] == ["int", "string", "string", "double"]
    assert table.count() == 2
    kept = csv_files.import_csv(spark, path, "imported_codes", os.path.join(scratch_dir, "tbl2"), types={"id": "string"})
    assert kept.schema["id"].dataType.simpleString() == "string"
