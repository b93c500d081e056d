"""Wall-clock date-time parsing with a caller's pattern, and hour of day.

Text is parsed into ``timestamp_ntz``: no session time zone is applied, so a
time that falls in a daylight-saving gap keeps the hour written.  With
``strict=True`` text that does not parse raises (Spark's ANSI behaviour);
with ``strict=False`` it becomes null.  For the incident log's own pattern
see ``tablewright.functions.incident_time``, which also rejects surrounding
spaces and other layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_datetime(df: DataFrame, column: str, fmt: str, strict: bool = True, out_col: str | None = None) -> DataFrame:
    """Add (or replace) ``out_col`` with ``column`` parsed by ``fmt`` as wall-clock time."""
    text = F.col(column)
    parsed = F.to_timestamp_ntz(text, F.lit(fmt))
    if not strict:
        # try_to_timestamp tells parseable text from the rest without raising;
        # the value itself comes from the zone-free parser.
        parsed = F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), parsed)
    return df.withColumn(out_col or column, parsed)


def hour_of_day(df: DataFrame, column: str, out_col: str = "hour") -> DataFrame:
    """Add the hour (0-23) of a date-time column, dropping date and minutes."""
    return df.withColumn(out_col, F.hour(F.col(column)).cast("int"))
