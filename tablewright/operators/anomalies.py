"""Places and days with more incidents than their surroundings or their past explain.

Both work on counts aggregated from the log (one row per map cell, or per
group and day), so a busy cell or a frequent description is a single row
before anything is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Map cells per degree of latitude and longitude.
CELLS_PER_DEGREE = 200


def hot_cells(df: DataFrame, lat: str = "latitude", lon: str = "longitude", per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Getis-Ord Gi* score of every map cell that has rows: ``cell_lat, cell_lon, reports, z``.

    Rows without a valid position are left out.  A cell is compared with the
    3-by-3 block around it, counting only cells that have rows.  ``z`` is null
    when all cells have equal counts or the block covers every cell.

    Each cell adds its count to the (at most nine) cells around it, so blocks
    are summed in one aggregation without joining the cells to themselves.
    """
    cells = (
        df.where(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180))
        .groupBy(
            F.floor(F.col(lat) * F.lit(float(per_degree))).cast("int").alias("cell_lat"),
            F.floor(F.col(lon) * F.lit(float(per_degree))).cast("int").alias("cell_lon"),
        )
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    around = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(o).alias("o")) for a in (-1, 0, 1) for o in (-1, 0, 1)])
    own = (F.col("_to.a") == 0) & (F.col("_to.o") == 0)
    blocks = (
        cells.withColumn("_to", F.explode(around))
        .groupBy((F.col("cell_lat") + F.col("_to.a")).alias("cell_lat"), (F.col("cell_lon") + F.col("_to.o")).alias("cell_lon"))
        .agg(
            F.max(F.when(own, F.col("reports"))).alias("reports"),
            F.count(F.lit(1)).cast("double").alias("_w"),
            F.sum("reports").cast("double").alias("_s"),
        )
        .where(F.col("reports").isNotNull())
    )
    overall = cells.agg(  # one row
        F.count(F.lit(1)).cast("double").alias("_n"), F.avg("reports").alias("_mean"), F.stddev_pop("reports").alias("_sd")
    )
    n, w = F.col("_n"), F.col("_w")
    spread = F.col("_sd") * F.sqrt(F.try_divide(n * w - w * w, n - 1))
    z = F.try_divide(F.col("_s") - w * F.col("_mean"), spread)
    return blocks.join(F.broadcast(overall)).select("cell_lat", "cell_lon", "reports", F.round(z, 6).alias("z"))


def daily_spikes(
    daily: DataFrame, group: str, day: str = "day", count: str = "reports", days: int = 28, least: int = 5
) -> DataFrame:
    """Days on which a group's count is far above its mean over the ``days`` calendar days before.

    ``daily`` has one row per group and day with rows; other days count as 0.
    A day is kept when its count is at least ``least`` and above
    ``baseline + 3 * sqrt(baseline)``.  Days with less than ``days`` days of
    history in the table are never returned but count in later baselines.
    """
    number = F.unix_date(day)
    before = Window.partitionBy(group).orderBy(number).rangeBetween(-days, -1)
    baseline = F.coalesce(F.sum(count).over(before), F.lit(0)).cast("double") / F.lit(float(days))
    first_day = F.broadcast(daily.agg(F.min(day).alias("_first")))  # one row
    return (
        daily.withColumn("baseline", baseline)
        .where((F.col(count) >= least) & (F.col(count) > F.col("baseline") + 3 * F.sqrt("baseline")))
        .join(first_day)
        .where(F.datediff(day, "_first") >= days)
        .select(group, day, count, "baseline")
    )
