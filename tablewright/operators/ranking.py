"""Ranking and top-k with ties.

``rank`` is 1 plus the number of rows with a strictly larger value, so tied
rows share a rank and a cut at ``k`` keeps every row tied at the cut.

``top_with_ties`` never sorts the whole input in one task: Spark finds the
k largest values with a per-partition top-k (``TakeOrderedAndProject``) in a
scalar subquery, the input is filtered against the k-th value, and ranks come
from the at most k distinct values that survive the filter -- all in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, value_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``value_col`` ranks within the top ``k`` (descending), with their rank."""
    if k < 1:
        raise ValueError("k must be at least 1")
    # The k-th largest value, as a scalar subquery of the same plan: a
    # per-partition top-k, then the smallest of those k values.
    cut = (
        df.where(F.col(value_col).isNotNull())
        .select(value_col)
        .orderBy(F.desc(value_col))
        .limit(k)
        .agg(F.min(value_col))
        .scalar()
    )
    kept = df.where(F.col(value_col) >= cut)
    # At most k distinct values are >= the k-th largest value, so this table
    # has at most k rows and may be broadcast.
    per_value = kept.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.orderBy(F.desc(value_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        value_col,
        (F.lit(1) + F.coalesce(F.sum("_n").over(larger), F.lit(0))).cast("int").alias(rank_col),
    )
    return kept.join(F.broadcast(ranks), value_col)


def rank_hours(hour_totals: DataFrame) -> DataFrame:
    """Rank an hour-of-day total table (at most 24 known hours and one null hour).

    Known hours get ``rank``; the unknown-time row keeps its total with a null
    rank.  Rows are ordered by total descending, then hour, unknown last.  The
    window runs over the aggregated table (at most 25 rows), ranking known and
    unknown hours apart so the unknown row never shifts a known hour's rank.
    """
    known_apart = Window.partitionBy(F.col("hour").isNull()).orderBy(F.desc("total"))
    rank = F.when(F.col("hour").isNotNull(), F.rank().over(known_apart)).cast("int")
    return hour_totals.select(F.col("hour").cast("int").alias("hour"), "total", rank.alias("rank")).orderBy(
        F.col("hour").isNull(), F.desc("total"), F.col("hour")
    )


def busiest_hours(df: DataFrame, time_col: str = "cdatetime", top: int | None = None) -> DataFrame:
    """Hours of the day by incidents, ranked; with ``top``, only known hours ranked within it (ties kept)."""
    from tablewright.operators.counting import count_by_hour

    totals = count_by_hour(df, time_col)
    if top is None:
        return rank_hours(totals)
    return top_with_ties(totals.where(F.col("hour").isNotNull()), "total", top).select("hour", "total", "rank")
