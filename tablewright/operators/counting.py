"""Group counts over the incident log.

Every count here is a single hash aggregation: Spark adds up rows inside each
map task before the shuffle (partial aggregation), so one description or hour
holding a third of the log costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.incident_time import hour_of_incident
from tablewright.functions.text import normalize_description


def count_by_category(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Rows per distinct value of ``column``, compared verbatim; all nulls form one group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))


def with_hour(df: DataFrame, time_col: str = "cdatetime", hour_col: str = "hour") -> DataFrame:
    """Add the hour of day written in the time text (null when the text does not parse)."""
    return df.withColumn(hour_col, hour_of_incident(time_col))


def count_by_hour(df: DataFrame, time_col: str = "cdatetime") -> DataFrame:
    """Rows per hour of day pooled over all dates; unknown times form the null hour."""
    return (
        df.select(hour_of_incident(time_col).alias("hour"))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def hourly_counts(df: DataFrame, group_col: str, time_col: str = "cdatetime") -> DataFrame:
    """Rows per (group value, hour of day); null group and null hour are values like any other."""
    return (
        df.select(group_col, hour_of_incident(time_col).alias("hour"))
        .groupBy(group_col, "hour")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def busiest_hour_per_group(df: DataFrame, group_col: str, time_col: str = "cdatetime") -> DataFrame:
    """For each group, the hour or hours with its largest count among known times.

    ``share`` is that count over the group's number of known-time rows.  The
    window runs over the aggregated (group, hour) table, at most 24 rows per
    group, never over raw rows.
    """
    hourly = hourly_counts(df, group_col, time_col).where(F.col("hour").isNotNull())
    by_group = Window.partitionBy(group_col)
    return (
        hourly.withColumn("_best", F.max("total").over(by_group))
        .withColumn("_known", F.sum("total").over(by_group))
        .where(F.col("total") == F.col("_best"))
        .select(
            group_col,
            "hour",
            "total",
            (F.col("total") / F.col("_known")).cast("double").alias("share"),
        )
    )


def count_by_normal_form(df: DataFrame, column: str, out_col: str = "description") -> DataFrame:
    """Rows per normal form of a text column, and how many raw spellings map to it.

    The log is first reduced to one row per raw spelling (a partial
    aggregation), so the Python normaliser sees each distinct spelling once
    rather than every row.  Null text and text empty after normalising form the
    null group, whose ``variants`` is 0.
    """
    spellings = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    normal = spellings.withColumn(out_col, normalize_description(F.col(column)))
    return normal.groupBy(out_col).agg(
        F.sum("_rows").cast("bigint").alias("count"),
        F.when(F.col(out_col).isNull(), F.lit(0))
        .otherwise(F.count(column))
        .cast("bigint")
        .alias("variants"),
    )
