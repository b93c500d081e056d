"""One-pass estimates for logs too large to count exactly.

Both use mergeable sketches that Spark combines inside each map task and then
across tasks, so the result does not depend on row order or partitioning and
the shuffle carries one small sketch per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hll_log_k(max_relative_error: float, sigmas: float = 5.0) -> int:
    """Smallest HLL ``lgConfigK`` whose relative standard error (about 1.04 / sqrt(2^k))
    is at most ``max_relative_error / sigmas``; an error if the largest sketch is not enough."""
    target = max_relative_error / sigmas
    for k in range(4, 22):
        if 1.04 / math.sqrt(2**k) <= target:
            return k
    raise ValueError(f"no sketch keeps a relative error of {max_relative_error}; the least is {sigmas * 1.04 / math.sqrt(2**21):.4f}")


def approx_distinct(df: DataFrame, column: str, max_relative_error: float, out_col: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct non-null values.

    The sketch size is chosen so that the allowed error is five standard
    errors; it does not grow with the data (2^k registers).  Small inputs are
    counted exactly by the sketch's list and set modes.
    """
    k = hll_log_k(max_relative_error)
    # The sketch passes over empty text, so text is counted with a letter before it.
    value = F.concat(F.lit("_"), F.col(column)) if dict(df.dtypes)[column] == "string" else F.col(column)
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, k)).cast("double").alias(out_col))


def approx_top(df: DataFrame, column: str, k: int, max_count_error: float, out_col: str = "est_count") -> DataFrame:
    """The ``k`` most frequent non-null values and their estimated counts.

    Uses a frequent-items sketch (``approx_top_k``).  Its a-priori count error
    is about 3.5 / (map size) times the number of counted rows, and the map
    holds at least the tracked items, so tracking 8 / error items keeps the
    error under half of ``max_count_error``.  Items tracked grow as 1 / error,
    not with the data.
    """
    tracked = max(k, int(math.ceil(8.0 / max_count_error)))
    top = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {int(k)}, {tracked})").alias("_top")
    )
    return top.select(F.explode("_top").alias("_item")).select(
        F.col("_item.item").alias(column), F.col("_item.count").cast("double").alias(out_col)
    )
