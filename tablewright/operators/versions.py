"""Current versions of re-sent records, and merging a batch into a stored table.

A report may be sent several times: exact copies, and later corrections with a
larger ``received_at``.  The current version is the row with the greatest
``received_at``; rows equal in key and ``received_at`` are copies.

Both steps are aggregations, not windows: a window over the key would sort
every version of a key in one task, while ``max_by`` is combined inside each
map task first, so a key holding a third of the log is reduced before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame,
    key: str = "report_id",
    order: str = "received_at",
    versions_col: str | None = "versions",
) -> DataFrame:
    """One row per ``key``: its row with the greatest ``order``, plus the number of distinct ``order`` values."""
    columns = df.columns
    others = [c for c in columns if c not in (key, order)]
    if not versions_col:
        current = df.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(order)).alias("_current"))
        return current.select(*[F.col(f"_current.{c}").alias(c) for c in columns])
    # Copies share key and order: collapse them first (combined map-side).
    distinct_versions = df.groupBy(key, order).agg(*[F.any_value(c).alias(c) for c in others])
    aggs = [F.max_by(F.struct(*columns), F.col(order)).alias("_current"), F.count(F.lit(1)).alias(versions_col)]
    latest = distinct_versions.groupBy(key).agg(*aggs)
    out = [F.col(f"_current.{c}").alias(c) for c in columns]
    return latest.select(*out, versions_col)


def merge_latest(target: DataFrame, batch: DataFrame, key: str = "report_id", order: str = "received_at") -> DataFrame:
    """The target after merging ``batch`` into it by ``key``.

    A batch report absent from the target is inserted; a target row is replaced
    when the batch holds a version with a greater ``order``.  Merging the same
    batch again changes nothing, so a retried merge is harmless.
    """
    columns = target.columns
    incoming = latest_versions(batch.select(*columns), key, order, versions_col=None)
    rest = F.struct(*(c for c in columns if c != key))
    t = target.select(key, rest.alias("_t"))
    b = incoming.select(key, rest.alias("_b"))
    merged = t.join(b, key, "full_outer")
    take_batch = F.col("_t").isNull() | (
        F.col("_b").isNotNull() & (F.col(f"_b.{order}") > F.col(f"_t.{order}"))
    )
    chosen = F.when(take_batch, F.col("_b")).otherwise(F.col("_t"))
    return merged.select(key, chosen.alias("_row")).select(*[F.col(c if c == key else f"_row.{c}").alias(c) for c in columns])
