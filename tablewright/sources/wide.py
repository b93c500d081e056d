"""The wide file: a headerless comma-separated data file and its sidecar header.

The header is a text file whose ``@inputs`` lines list the input column names
in file order, possibly over several lines and with uneven spacing; the label
``class`` follows the inputs in every data line.  Data lines are plain
comma-separated text with no quoting.

Column names are resolved on the driver (the header is small and does not grow
with the data); the data itself is split and projected by the executors, and
only the requested fields are materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INPUTS_MARKER = "@inputs"
LABEL_NAME = "class"
# Spaces, tabs and carriage returns around a header item.
_EDGE_SPACE = r"^[ \t\r]+|[ \t\r]+$"


def read_header_text(spark: SparkSession, path: str) -> DataFrame:
    """A header text file as ``(line_no, line)`` rows, numbered from 1."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split("value", "\n")).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A headerless data file as ``line`` rows."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def header_columns(header: DataFrame, label: str = LABEL_NAME, marker: str = INPUTS_MARKER) -> DataFrame:
    """``(position, name)`` for every column of the wide file, in file order, the label last.

    Only lines starting with ``@inputs`` contribute: the rest of the line is
    split on commas, each item is trimmed of spaces, tabs and carriage returns,
    and empty items are dropped.
    """
    inputs = header.where(F.col("line").startswith(marker))
    items = inputs.select(
        "line_no",
        F.posexplode(F.split(F.substring(F.col("line"), len(marker) + 1, 1 << 30), ",")).alias("item_no", "raw"),
    ).select("line_no", "item_no", F.regexp_replace("raw", _EDGE_SPACE, "").alias("name"))
    items = items.where(F.col("name") != "")
    # The header has a fixed size, so numbering its names in one window is cheap.
    ordered = Window.orderBy("line_no", "item_no")
    names = items.select((F.row_number().over(ordered) - 1).cast("int").alias("position"), "name")
    label_row = items.agg(F.count(F.lit(1)).cast("int").alias("position")).select(
        "position", F.lit(label).alias("name")
    )
    return names.unionByName(label_row)


def header_names(header: DataFrame, label: str = LABEL_NAME, marker: str = INPUTS_MARKER) -> list[str]:
    """The wide file's column names in file order; raises when no ``@inputs`` line exists."""
    names = [r["name"] for r in header_columns(header, label, marker).orderBy("position").collect()]
    # Only the label came back: either no marker line or marker lines without names.
    if names == [label] and header.where(F.col("line").startswith(marker)).limit(1).count() == 0:
        raise ValueError(f"the header has no {marker} line")
    return names


def resolve_positions(names: list[str], wanted: list[str]) -> list[int]:
    """Positions of ``wanted`` among ``names``; unknown, ambiguous or repeated requests raise."""
    if len(set(wanted)) != len(wanted):
        raise ValueError(f"a column is requested twice: {wanted}")
    positions = []
    for name in wanted:
        hits = [i for i, n in enumerate(names) if n == name]
        if not hits:
            raise ValueError(f"unknown column {name!r}")
        if len(hits) > 1:
            raise ValueError(f"column {name!r} appears {len(hits)} times in the header")
        positions.append(hits[0])
    return positions


def strip_carriage_return(line_col: str = "line"):
    """The line without one trailing carriage return."""
    line = F.col(line_col)
    return F.when(line.endswith("\r"), F.expr(f"substring(`{line_col}`, 1, length(`{line_col}`) - 1)")).otherwise(line)


def line_fields(line_col: str = "line"):
    """The comma-separated fields of a line (trailing empty fields kept), after removing one trailing carriage return."""
    return F.split(strip_carriage_return(line_col), ",", -1)


def read_wide(
    lines: DataFrame,
    names: list[str],
    wanted: list[str] | None = None,
    keep: list[str] | None = None,
    line_col: str = "line",
) -> DataFrame:
    """Name the fields of each line by the header; short lines give nulls for missing fields.

    Only the ``wanted`` columns (all by default) are produced, each as text,
    in the requested order; values follow their names whatever the request
    order.  ``keep`` columns of ``lines`` (such as a line id) are carried along.
    """
    wanted = list(names) if wanted is None else list(wanted)
    positions = resolve_positions(names, wanted)
    fields = line_fields(line_col)
    return lines.select(
        *(keep or []),
        *[F.get(fields, pos).alias(name) for name, pos in zip(wanted, positions)],
    )


def read_wide_files(spark: SparkSession, data_path: str, header_path: str, wanted: list[str] | None = None) -> DataFrame:
    """Read a headerless wide text file, its columns named by the header text file at ``header_path``."""
    names = header_names(read_header_text(spark, header_path))
    return read_wide(read_lines(spark, data_path), names, wanted)


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep ``names`` of ``df`` in the given order; an unknown or repeated name raises."""
    resolve_positions(df.columns, names)
    return df.select(*[F.col(f"`{n}`") for n in names])
