"""Combinations of feature values that occur together more often than chance explains."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_combinations(counts: DataFrame, features: list[str], rows: str = "reports", least: int = 10) -> DataFrame:
    """Patterns of two or more features with at least ``least`` rows and clearly more than expected.

    ``counts`` has the number of ``rows`` for each combination of all
    features, none of them null.  One ``cube`` counts every pattern; features
    that a pattern leaves open are null.  ``expected`` is what the shares of the
    single values make likely; a pattern is kept when it exceeds that by three
    times its root.
    """
    cube = counts.cube(*features).agg(F.sum(rows).alias(rows))
    fixed = reduce(lambda n, c: n + F.col(c).isNotNull().cast("int"), features, F.lit(0))
    total = counts.agg(F.sum(rows).cast("double")).scalar()
    found = cube.where((fixed >= 2) & (F.col(rows) >= least)).withColumn("_total", total)
    for c in features:
        single = counts.groupBy(F.col(c).alias(f"_{c}")).agg(F.sum(rows).alias(f"_rows_{c}"))
        found = found.join(single, F.col(c) == F.col(f"_{c}"), "left")
    shares = [F.coalesce(F.col(f"_rows_{c}") / F.col("_total"), F.lit(1.0)) for c in features]
    expected = F.round(F.col("_total") * reduce(mul, shares), 9)
    return found.select(*features, rows, expected.alias("expected")).where(F.col(rows) > F.col("expected") + 3 * F.sqrt("expected"))
