"""Line-level checks of the wide data file against its header."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.sources.wide import line_fields, strip_carriage_return


#: Groups that the lines of one repeated text are spread over.
SALTS = 32


def audit_lines(lines: DataFrame, width: int, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Width, missing-value marks, status and repeat flag of every line.

    After removing one trailing carriage return: ``n_fields`` is the number of
    comma-separated fields (0 for an empty line) and ``n_missing`` the number of
    fields equal to ``?`` after trimming spaces.  ``status`` is ``empty``,
    ``short`` or ``long`` against the header ``width``, else ``missing`` when a
    field is marked missing, else ``ok``.  ``repeat`` is true when a line with a
    smaller id has exactly the same text.

    Repeats are found by aggregating a SHA-256 digest of each line to its
    smallest id and joining back on the digest: the shuffle carries 32-byte
    digests instead of kilobyte lines.  Only digests that occur more than once
    are joined, each repeated for ``SALTS`` groups of lines, so that a text
    repeated many times is spread over as many tasks.
    """
    text = strip_carriage_return(line_col)
    fields = line_fields(line_col)
    n_fields = F.when(text == "", F.lit(0)).otherwise(F.size(fields)).cast("int")
    n_missing = F.when(text == "", F.lit(0)).otherwise(
        F.size(F.filter(fields, lambda f: F.trim(f) == "?"))
    ).cast("int")
    status = (
        F.when(text == "", F.lit("empty"))
        .when(n_fields < width, F.lit("short"))
        .when(n_fields > width, F.lit("long"))
        .when(n_missing > 0, F.lit("missing"))
        .otherwise(F.lit("ok"))
    )
    checked = lines.select(
        id_col,
        F.sha2(F.col(line_col), 256).alias("_digest"),
        n_fields.alias("n_fields"),
        n_missing.alias("n_missing"),
        status.alias("status"),
    )
    firsts = checked.groupBy("_digest").agg(F.min(id_col).alias("_first_id"), F.count(F.lit(1)).alias("_copies"))
    repeated = firsts.where("_copies > 1").select(
        "_digest", "_first_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    )
    salted = checked.withColumn("_salt", F.pmod(F.xxhash64(id_col), F.lit(SALTS)).cast("int"))
    return salted.join(repeated, ["_digest", "_salt"], "left").select(
        id_col, "n_fields", "n_missing", "status", F.coalesce(F.col(id_col) > F.col("_first_id"), F.lit(False)).alias("repeat")
    )


def profile_columns(lines: DataFrame, names: DataFrame, line_col: str = "line") -> DataFrame:
    """For each ``(position, name)`` of ``names``: lines with a value, a missing mark or neither, and distinct values.

    Fields are counted per value before the shuffle, so a common value is one
    row of each task.
    """
    cells = lines.select(F.posexplode(line_fields(line_col)).alias("position", "_field"))
    counts = cells.groupBy("position", F.trim("_field").alias("_value")).agg(F.count(F.lit(1)).alias("_lines"))
    is_value = ~F.col("_value").isin("", "?")
    found = counts.groupBy("position").agg(
        F.sum(F.when(is_value, F.col("_lines"))).alias("_values"),
        F.sum(F.when(F.col("_value") == "?", F.col("_lines"))).alias("_missing"),
        F.count_if(is_value).alias("_distinct"),
    )
    total = F.broadcast(lines.agg(F.count(F.lit(1)).alias("_all")))  # one row
    n_values, n_missing = F.coalesce("_values", F.lit(0)), F.coalesce("_missing", F.lit(0))
    return names.join(found, "position", "left").join(total).select(
        "position",
        "name",
        n_values.alias("n_values"),
        n_missing.alias("n_missing"),
        (F.col("_all") - n_values - n_missing).alias("n_absent"),
        F.coalesce("_distinct", F.lit(0)).alias("n_distinct"),
    )


def predictor_strengths(lines: DataFrame, names: DataFrame, class_pos: int, line_col: str = "line") -> DataFrame:
    """For each ``(position, name)`` of ``names``: how much its values tell about the class, and its rank.

    Only lines of class ``0`` or ``1`` with a value in the column count for it.
    ``strength`` is the share of class variance that the values explain, less
    the share expected by chance; it is null unless both classes occur.

    As in ``profile_columns``, fields are counted per value before the shuffle.
    """
    fields = line_fields(line_col)
    label = F.trim(F.get(fields, class_pos))
    cells = lines.where(label.isin("0", "1")).select(
        (label == "1").cast("int").alias("_one"), F.posexplode(fields).alias("position", "_field")
    )
    values = (
        cells.groupBy("position", F.trim("_field").alias("_value"))
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("_one").alias("_ones"))
        .where(~F.col("_value").isin("", "?"))
    )
    ones = F.col("_ones").cast("double")
    found = values.groupBy("position").agg(
        F.sum("_lines").alias("n"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("_ones").cast("double").alias("_ones"),
        F.sum(ones * ones / F.col("_lines")).alias("_squares"),
    )
    n, k = F.col("n").cast("double"), F.col("n_distinct")
    explained = F.try_divide(F.col("_squares") - ones * ones / n, ones * (n - ones) / n)
    strength = F.round(explained - F.try_divide(k - F.lit(1.0), n - F.lit(1.0)), 9)
    table = names.join(found, "position", "left").select(
        "position",
        "name",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        strength.alias("strength"),
    )
    # The window runs over the column names, not over lines.
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("strength")))
    return table.withColumn("rank", F.when(F.col("strength").isNotNull(), rank).cast("int"))


def class_counts(lines: DataFrame, class_pos: int, line_col: str = "line") -> DataFrame:
    """Lines whose label field (trimmed of spaces) is ``1`` or ``0``, the rest, and ones / zeros."""
    label = F.trim(F.get(line_fields(line_col), class_pos))
    counts = lines.agg(
        F.count_if(label == "1").alias("ones"),
        F.count_if(label == "0").alias("zeros"),
        F.count(F.lit(1)).alias("_all"),
    )
    return counts.select(
        "ones",
        "zeros",
        (F.col("_all") - F.col("ones") - F.col("zeros")).alias("other"),
        F.try_divide(F.col("ones").cast("double"), F.col("zeros").cast("double")).alias("ratio"),
    )
