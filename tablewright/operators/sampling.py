"""Class filters, class balance, sampling and train/test splits.

Random choices are keyed (``tablewright.functions.keyed_draw``): given a
unique row key, a row's fate depends only on the seed and the key, so results
are the same in any partition layout and after any task is recomputed.
Without a key, Spark's per-partition samplers are used instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.keyed_draw import keyed_uniform, sample_salt, split_salt


def filter_class(df: DataFrame, label: str, value, negate: bool = False) -> DataFrame:
    """Rows whose label equals ``value`` (or, negated, differs from it); a null label passes neither."""
    cond = F.col(label) != F.lit(value) if negate else F.col(label) == F.lit(value)
    return df.where(cond)


def fill_numeric_nulls(df: DataFrame, value=0, columns: list[str] | None = None) -> DataFrame:
    """Replace null (and NaN) in numeric columns (all of them, or ``columns``); text is untouched."""
    if columns is None:
        numeric = ("int", "bigint", "smallint", "tinyint", "double", "float")
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() in numeric or f.dataType.simpleString().startswith("decimal")]
    return df.fillna(value, subset=list(columns))


def class_ratio(df: DataFrame, label: str, one=1, zero=0) -> DataFrame:
    """Counts of label ``one``, ``zero`` and null, and ones / zeros (null when there are no zeros)."""
    counts = df.agg(
        F.count_if(F.col(label) == F.lit(one)).alias("ones"),
        F.count_if(F.col(label) == F.lit(zero)).alias("zeros"),
        F.count_if(F.col(label).isNull()).alias("nulls"),
    )
    return counts.select(
        "ones",
        "zeros",
        "nulls",
        F.try_divide(F.col("ones").cast("double"), F.col("zeros").cast("double")).alias("ratio"),
    )


def union_rows(*frames: DataFrame) -> DataFrame:
    """Bag union matched by column name; duplicates survive."""
    if not frames:
        raise ValueError("union_rows needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``, without replacement."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(keyed_uniform(key, sample_salt(seed)) < F.lit(fraction))


def class_counts(df: DataFrame, label: str, base_class) -> tuple[int, int]:
    """(rows of ``base_class``, non-null rows of any other class), in one pass."""
    row = df.agg(
        F.count_if(F.col(label) == F.lit(base_class)).alias("base"),
        F.count_if(F.col(label) != F.lit(base_class)).alias("other"),
    ).first()
    return int(row["base"]), int(row["other"])


def balance_condition(
    df: DataFrame,
    label: str,
    base_class=1,
    ratio: float = 1.0,
    seed: int = 1234,
    key: str = "row_id",
) -> Column:
    """Keyed keep-condition of ``undersample``: true for every base row and for each
    other labelled row with probability ``min(1, ratio * n_base / n_other)``.

    The keep probability is a scalar subquery over one pass of class counts,
    part of the same plan, so nothing runs until the result is needed.  An input with no base rows or no other
    rows fails when the plan runs.
    """
    sizes = df.agg(
        F.count_if(F.col(label) == F.lit(base_class)).alias("base"),
        F.count_if(F.col(label) != F.lit(base_class)).alias("other"),
    )
    n_base, n_other = F.col("base"), F.col("other")
    p = sizes.select(
        F.when(
            (n_base == 0) | (n_other == 0),
            F.raise_error(F.lit(f"cannot balance: class {base_class!r} or the other classes have no rows")),
        ).otherwise(F.least(F.lit(1.0), F.lit(float(ratio)) * n_base / n_other))
    ).scalar()
    kept_other = (F.col(label) != F.lit(base_class)) & (keyed_uniform(key, sample_salt(seed)) < p)
    return (F.col(label) == F.lit(base_class)) | kept_other


def undersample(
    df: DataFrame,
    label: str,
    base_class=1,
    ratio: float = 1.0,
    seed: int = 1234,
    key: str | None = None,
) -> DataFrame:
    """Keep every ``base_class`` row and each other row with probability ``min(1, ratio * n_base / n_other)``.

    Rows with a null label are dropped.  An input with no base rows or no
    other rows is an error.  With a ``key`` the draw is keyed and repeatable;
    without one Spark's per-partition sampler is used.
    """
    if key is not None:
        return df.where(balance_condition(df, label, base_class, ratio, seed, key))
    n_base, n_other = class_counts(df, label, base_class)
    if n_base == 0 or n_other == 0:
        raise ValueError(f"cannot balance: {n_base} rows of class {base_class!r} and {n_other} other rows")
    p = min(1.0, ratio * n_base / n_other)
    others = filter_class(df, label, base_class, negate=True).sample(False, p, seed)
    return union_rows(filter_class(df, label, base_class), others)


def assign_split(
    df: DataFrame,
    key: str,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 1234,
    names: tuple[str, str] = ("train", "test"),
    split_col: str = "split",
) -> DataFrame:
    """Add ``split``: each row goes to the first set with probability ``weights[0] / sum(weights)``."""
    first = weights[0] / float(sum(weights))
    return df.withColumn(
        split_col,
        F.when(keyed_uniform(key, split_salt(seed)) < F.lit(first), F.lit(names[0])).otherwise(F.lit(names[1])),
    )


def train_test_split(
    df: DataFrame,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 1234,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive, unstratified random split into (train, test)."""
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    marked = assign_split(df, key, weights, seed)
    return (
        marked.where(F.col("split") == "train").drop("split"),
        marked.where(F.col("split") == "test").drop("split"),
    )
