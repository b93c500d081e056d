"""A small set of columns that tell much about a label without repeating each other.

Columns are chosen one by one (minimum redundancy, maximum relevance).  Every
step is one pass that counts pairs of groups inside each task before the
shuffle; what reaches the Spark driver is one number for each column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.session import stored
from tablewright.sources.wide import line_fields

#: Groups that the range of a numeric column is cut into.
BINS = 10
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _number(value: Column) -> Column:
    return F.when(value.rlike(_NUMBER), value.cast("double"))


def grouped_fields(lines: DataFrame, width: int, label_pos: int, line_col: str = "line") -> DataFrame:
    """The first ``width`` fields of every line of class ``0`` or ``1`` as an array ``groups``.

    Numbers fall into ``BINS`` equal parts of their column's range, any other
    text is a group of its own, and a missing value is null.
    """
    values = F.transform(F.slice(line_fields(line_col), 1, width), lambda v: F.trim(v))
    labelled = lines.select(values.alias("values")).where(F.get("values", F.lit(label_pos)).isin("0", "1"))
    found = labelled.select(F.posexplode("values").alias("position", "value")).groupBy("position")
    ranges = {r.position: (r.low, r.high) for r in found.agg(F.min(_number(F.col("value"))).alias("low"), F.max(_number(F.col("value"))).alias("high")).collect()}
    low, high = (F.lit([float(ranges.get(k, (None, None))[side] or 0.0) for k in range(width)]) for side in (0, 1))

    def group(value: Column, position: Column) -> Column:
        a, b = F.get(low, position), F.get(high, position)
        part = F.coalesce(F.floor(F.try_divide(BINS * (_number(value) - a), b - a)), F.lit(0))
        text = F.when(~value.isin("", "?"), F.concat(F.lit("="), value))
        return F.when(value.rlike(_NUMBER), F.least(part, F.lit(BINS - 1)).cast("string")).otherwise(text)

    return labelled.select(F.transform("values", group).alias("groups"))


def information_with(grouped: DataFrame, position: int) -> dict[int, float]:
    """Mutual information (natural logarithm) of every column's groups with those of one column."""
    cells = grouped.select(F.get("groups", F.lit(position)).alias("other"), F.posexplode("groups").alias("position", "own"))
    both = cells.where("own IS NOT NULL AND other IS NOT NULL").groupBy("position", "own", "other").agg(F.count(F.lit(1)).cast("double").alias("n"))

    def spread(column: str) -> DataFrame:
        """What one margin adds: the sum of n * ln(n) over its groups."""
        return both.groupBy("position", column).agg(F.sum("n").alias("n")).select("position", (-F.col("n") * F.ln("n")).alias("part"), F.lit(0.0).alias("n"))

    parts = both.select("position", (F.col("n") * F.ln("n")).alias("part"), "n").unionByName(spread("own")).unionByName(spread("other"))
    sums = parts.groupBy("position").agg(F.sum("part").alias("part"), F.sum("n").alias("n"))
    return {r.position: r.value for r in sums.select("position", (F.col("part") / F.col("n") + F.ln("n")).alias("value")).collect()}


def choose_columns(lines: DataFrame, names: list[str], label_pos: int, wanted: int = 6, line_col: str = "line") -> DataFrame:
    """Choose ``wanted`` columns (all, if there are fewer) by relevance less redundancy.

    ``relevance`` is a column's information with the label, ``redundancy`` its
    mean information with the columns chosen before it.  Ties, to nine decimals,
    go to the smaller position.  Returns one row per choice: ``choice`` (from
    1), ``position``, ``name``, ``relevance`` and ``redundancy``.
    """
    grouped = stored(grouped_fields(lines, len(names), label_pos, line_col), "grouped-fields")
    relevance = information_with(grouped, label_pos)
    left = [k for k in range(len(names)) if k != label_pos]
    shared, rows = dict.fromkeys(left, 0.0), []
    while left and len(rows) < wanted:
        redundancy = {k: shared[k] / max(1, len(rows)) for k in left}
        best = min(left, key=lambda k: (-round(relevance.get(k, 0.0) - redundancy[k], 9), k))
        rows.append((len(rows) + 1, best, names[best], relevance.get(best, 0.0), redundancy[best]))
        left.remove(best)
        if left and len(rows) < wanted:
            for k, value in information_with(grouped, best).items():
                if k in shared:
                    shared[k] += value
    return lines.sparkSession.createDataFrame(rows, "choice int, position int, name string, relevance double, redundancy double")
