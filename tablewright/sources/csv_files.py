"""CSV folders that read back exactly, typed CSV reads, and imports into named tables.

Spark's default CSV round trip loses information: the writer trims spaces
and the reader turns empty text into null.  ``write_csv`` / ``read_csv_exact``
fix the options on both sides so that empty text, surrounding spaces, commas,
quotes, line breaks, Unicode, NaN and full-precision timestamps survive:

* spaces are written as they are (both ``ignore...WhiteSpace`` options off);
* empty text is written quoted (``""``) and null as an empty unquoted field;
* the reader maps an empty unquoted field to a sentinel that is then read as
  null, while a quoted empty field stays empty text;
* timestamps are written with microseconds and a UTC offset;
* the reader allows quoted line breaks (``multiLine``).

Every part file starts with a header line; the writer replaces earlier content
of the target folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Read in place of an empty unquoted field, then turned into null.  U+FFFF is a
# Unicode noncharacter and does not occur in interchanged text.
_NULL_SENTINEL = "\uffff"

_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_SENTINEL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a folder of headed CSV part files, replacing earlier content.

    Each task writes its own part file, so nothing passes through one task or
    the driver.
    """
    options = dict(_WRITE_OPTIONS)
    if len(df.columns) == 1:
        options["nullValue"] = _NULL_SENTINEL  # an empty field alone would be a blank line, which readers skip
    df.write.mode("overwrite").options(**options).csv(path)
    return path


def read_csv_exact(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with ``schema``.

    The header of every file must name the schema's columns in order.  Quoted
    line breaks are allowed, so each file is one read task; ``write_csv``
    writes one file per task, so the read is as parallel as the write was.
    """
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read a headed CSV with a declared schema bound by position.

    A header whose names differ from the schema's is an error.  A number that
    does not parse becomes null and its row is kept; strings are kept exactly
    as written, surrounding spaces included.
    """
    return (
        spark.read.schema(schema)
        .options(
            header="true",
            sep=sep,
            quote='"',
            escape='"',
            multiLine="true",
            enforceSchema="false",
            mode="PERMISSIVE",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            nullValue=_NULL_SENTINEL,
            emptyValue="",
        )
        .csv(path)
    )


def import_csv(
    spark: SparkSession,
    path: str,
    table: str,
    location: str | None = None,
    types: dict[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load a headed CSV into the named table ``table`` and return it read back by name.

    Column names come from the header line and one type is inferred per column
    (an extra pass over the file).  ``types`` overrides the type of chosen
    columns, for example to keep dates or zero-padded codes as text; when every
    column is given no inference pass is made.  The table's files are stored at
    ``location`` (by default, in the session's warehouse).  ``multiline`` allows
    quoted line breaks and makes each file a single read task; turn it off for
    few large files whose text is known to have no line breaks.
    """
    reader = spark.read.options(
        header="true",
        multiLine=str(multiline).lower(),
        escape='"',
        nullValue=_NULL_SENTINEL,
        emptyValue="",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        timestampFormat=TIMESTAMP_FORMAT,
    )
    if types:
        header = spark.read.options(header="true", escape='"', multiLine=str(multiline).lower()).csv(path).columns
        if set(types) >= set(header):
            df = reader.schema(", ".join(f"`{c}` {types[c]}" for c in header)).csv(path)
        else:
            df = reader.option("inferSchema", "true").csv(path)
            df = df.select(*[(df[c].cast(types[c]) if c in types else df[c]).alias(c) for c in df.columns])
    else:
        df = reader.option("inferSchema", "true").csv(path)
    writer = df.write.mode("overwrite")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return spark.table(table)
