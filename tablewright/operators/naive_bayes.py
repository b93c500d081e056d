"""Naive Bayes over numbers and categories together.

Given the class, every predictor is taken as independent.  A number follows a
normal distribution with the class's mean and variance; a category has its
share of the class's rows, with one row added to each value.  One aggregation
over the rows learns everything: a line for each class and number, and one for
each class and category value.  A row's score is the logarithm of the odds of
class 1, a sum with one term for each predictor.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NaiveBayes:
    """``curves`` has for each number the terms of x squared, x and 1; ``odds`` for each category column its values' terms."""

    prior: float
    curves: dict[str, tuple[float, float, float]]
    odds: dict[str, dict[str | None, float]]
    unseen: dict[str, float]


def fit_naive_bayes(train: DataFrame, label: str, numeric: list[str], categorical: list[str]) -> NaiveBayes:
    """Learn from rows with a 0/1 label; rows without one are left out.

    A null number tells nothing about the class; a null category is a value of
    its own.  The category values are held on the Spark driver, as those of the
    category encoders are.
    """

    def cell(column: str, value: Column, number: Column) -> Column:
        return F.struct(F.lit(column).alias("column"), value.cast("string").alias("value"), number.cast("double").alias("x"))

    none = F.lit(None)
    cells = [cell("", none, none), *(cell(c, none, F.col(c)) for c in numeric), *(cell(c, F.col(c), none) for c in categorical)]
    rows = train.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("_label"), F.inline(F.array(*cells)))
    found = rows.groupBy("_label", "column", "value").agg(F.count("*").alias("rows"), F.avg("x").alias("mean"), F.var_pop("x").alias("variance")).collect()

    sizes = {k: sum(r["rows"] for r in found if r["column"] == "" and r["_label"] == k) for k in (0, 1)}
    moments = {(r["column"], r["_label"]): (r["mean"], r["variance"]) for r in found if r["column"] in numeric and r["mean"] is not None}
    counts: dict[str, dict[str | None, list[int]]] = {c: {} for c in categorical}
    for r in found:
        if r["column"] in counts:
            counts[r["column"]].setdefault(r["value"], [0, 0])[r["_label"]] = r["rows"]
    odds, unseen = {}, {}
    for c, values in counts.items():
        room = len(values) + 1  # one place for values not seen here
        rest = log((sizes[0] + room) / (sizes[1] + room))
        odds[c] = {v: log((ones + 1) / (zeros + 1)) + rest for v, (zeros, ones) in values.items()}
        unseen[c] = rest
    curves = {c: _curve(moments[c, 0], moments[c, 1]) for c in numeric if (c, 0) in moments and (c, 1) in moments}
    return NaiveBayes(log((sizes[1] + 1) / (sizes[0] + 1)), curves, odds, unseen)


def _curve(zero: tuple[float, float], one: tuple[float, float]) -> tuple[float, float, float]:
    """The logarithm of the ratio of two normal densities as a polynomial of x."""
    least = 1e-6 * (max(zero[1], one[1]) + (zero[0] - one[0]) ** 2) or 1.0  # a constant number has no variance of its own
    (m, v), (n, w) = ((mean, max(variance, least)) for mean, variance in (zero, one))
    return 0.5 / v - 0.5 / w, n / w - m / v, 0.5 * (m * m / v - n * n / w + log(v / w))


def score_naive_bayes(model: NaiveBayes, df: DataFrame, score: str = "score", prediction: str = "prediction") -> DataFrame:
    """Add the log odds of class 1 and the likelier class (0 on a tie); no row is added or lost."""
    spark, out, terms = df.sparkSession, df, [F.lit(model.prior)]
    for c, (square, slope, constant) in model.curves.items():
        x = F.col(c).cast("double")
        terms.append(F.coalesce(x * x * square + x * slope + constant, F.lit(0.0)))
    for i, (c, values) in enumerate(model.odds.items()):
        terms.append(F.coalesce(f"_odds_{i}", F.lit(model.unseen[c])))
        table = spark.createDataFrame([(v, x) for v, x in values.items()], f"_value_{i} string, _odds_{i} double")
        out = out.join(table, F.col(c).cast("string").eqNullSafe(F.col(f"_value_{i}")), "left")
    total = reduce(add, terms)
    return out.select(*df.columns, total.alias(score)).withColumn(prediction, (F.col(score) > 0).cast("double"))
