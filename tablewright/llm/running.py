"""Running totals over a whole table without gathering it in one place."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_buckets(df: DataFrame, key: str, name: str, count: int | None = None) -> DataFrame:
    """Add a bucket number that rises with the numeric column ``key``; nulls have the last one.

    The cut points are quantiles (``count`` buckets; by default a few for each
    shuffle partition), so rows spread evenly; rows of equal key share a bucket.
    """
    count = count or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    as_double = df.withColumn(name, F.col(key).cast("double"))
    cuts = sorted(set(as_double.approxQuantile(name, [i / count for i in range(1, count)], 0.2 / count)))
    splits = [-float("inf"), *(cuts or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol=name, outputCol=f"{name}_bucket", handleInvalid="keep").transform(as_double)
    return ranged.withColumn(name, F.coalesce(F.col(f"{name}_bucket").cast("int"), F.lit(len(splits)))).drop(f"{name}_bucket")


def running_total(df: DataFrame, value: str, out: str, bucket: str, order: list[Column], group: list[str] | None = None) -> DataFrame:
    """Add to each row the sum of ``value`` over the rows before it.

    ``bucket`` numbers stretches of the order, ``order`` sorts rows inside
    one; with ``group`` every group has a total of its own.  Buckets are summed
    first and only their sums are put in one order.
    """
    group = group or []
    sums = df.groupBy(*group, bucket).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    base = sums.select(*(F.col(g).alias(f"_{g}") for g in group), F.col(bucket).alias("_bucket"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    same = [F.col(bucket) == F.col("_bucket"), *(F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group)]
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = df.withColumn(out, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return placed.join(base, same).withColumn(out, F.col(out) + F.col("_base")).drop("_base", "_bucket", *(f"_{g}" for g in group))
