"""Validation of incident rows: a status for every row, and the reason a row fails.

Checks run in order and the first failure gives the status:

1. ``bad_time``        -- the time text is null or does not parse as ``M/d/yy H:mm``;
2. ``no_description``  -- the description is null or only white space;
3. ``repeat``          -- the row is an exact copy of another row: of a group of
   identical rows exactly one passes;
4. ``ok``.

Repeats are found with one aggregation over whole rows (combined map-side),
and the output is rebuilt from the group counts, so one row copied a million
times is never gathered in one task: its copies are re-emitted in bounded
chunks spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.incident_time import parse_incident_time

# Copies of one row are re-emitted in chunks of at most this many rows.
REPEAT_CHUNK = 65536

# Null text, or text made only of white space (no-break spaces included).
_BLANK = r"^[\s\p{Z}]*$"


def first_failure(time_col: str = "cdatetime", text_col: str = "crimedescr") -> Column:
    """Status from the row-level checks, null when the row passes them."""
    return (
        F.when(parse_incident_time(time_col).isNull(), F.lit("bad_time"))
        .when(F.col(text_col).isNull() | F.col(text_col).rlike(_BLANK), F.lit("no_description"))
    )


def expand_counts(
    groups: DataFrame, count_col: str, keep: list[str], chunk: int = REPEAT_CHUNK, index_col: str | None = None
) -> DataFrame:
    """One output row per unit of ``count_col`` in each group, without building large arrays.

    Groups of at most ``chunk`` rows are exploded where they are.  Larger
    groups become ceil(n / chunk) chunk rows, which are spread over the cluster
    before each is exploded into at most ``chunk`` rows, so a group holding a
    third of the data is re-emitted by many tasks.  ``index_col`` numbers the
    rows of each group from 0.  Both paths read the same aggregate, whose
    shuffle Spark runs once.
    """
    n = F.col(count_col)
    small = groups.where((n > 0) & (n <= chunk)).select(
        *keep, F.posexplode(F.array_repeat(F.lit(True), n.cast("int"))).alias("_index", "_unit")
    )
    chunks = groups.where(n > chunk).select(
        *keep,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))).alias("_chunk"),
    )
    sized = chunks.select(
        *keep,
        "_chunk",
        F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * chunk).cast("int").alias("_len"),
    )
    # Spread the chunk rows over the cluster before they are exploded (hashing
    # the chunk number sends the chunks of one group to different tasks).
    sized = sized.repartition(*keep, "_chunk")
    large = sized.select(
        *keep, "_chunk", F.posexplode(F.array_repeat(F.lit(True), F.col("_len"))).alias("_pos", "_unit")
    ).select(*keep, (F.col("_chunk") * chunk + F.col("_pos")).alias("_index"))
    out = small.select(*keep, F.col("_index").cast("long").alias("_index")).unionByName(
        large.select(*keep, F.col("_index").cast("long").alias("_index"))
    )
    return out.withColumnRenamed("_index", index_col) if index_col else out.drop("_index")


def quarantine_status(
    df: DataFrame,
    out_cols: tuple[str, ...] = ("report_id", "received_at"),
    time_col: str = "cdatetime",
    text_col: str = "crimedescr",
) -> DataFrame:
    """``out_cols`` plus ``status`` for every input row.

    One scan and one aggregation: rows are grouped by their full content and
    first failing check, then each group is re-emitted with its status --
    the failure for failing rows, else ``ok`` for the first copy and
    ``repeat`` for the others.
    """
    checked = df.withColumn("_failure", first_failure(time_col, text_col))
    groups = checked.groupBy(*df.columns, "_failure").agg(F.count(F.lit(1)).alias("_copies"))
    rows = expand_counts(groups, "_copies", list(out_cols) + ["_failure"], index_col="_copy")
    status = F.coalesce(F.col("_failure"), F.when(F.col("_copy") == 0, F.lit("ok")).otherwise(F.lit("repeat")))
    return rows.select(*out_cols, status.alias("status"))


def split_by_status(df: DataFrame, status_col: str = "status") -> tuple[DataFrame, DataFrame]:
    """(rows with status ``ok``, all other rows)."""
    return df.where(F.col(status_col) == "ok"), df.where(F.col(status_col) != "ok")
