"""Daily forecasts of many series at once, tested on their last weeks.

A series' level is its mean per day with older days weighing less; every half
life halves a day's weight.  The level is multiplied by the season: how much
busier than the average each weekday is over all series, which single small
series could not tell.  Both are weighted sums, so all series and both forecasts
(from before the test days, and from all days) are one aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days after which a day weighs half.
HALF_LIFE = 90


def _weight(origin: dt.date, day: str, half_life: float) -> Column:
    """The weight of a day for a forecast made after ``origin``; later days have none."""
    age = F.datediff(F.lit(origin), day)
    return F.when(age >= 0, F.pow(F.lit(0.5), age / half_life)).otherwise(0.0)


def forecast_days(daily: DataFrame, group: str, day: str = "day", count: str = "reports", days: int = 28, half_life: float = HALF_LIFE) -> DataFrame:
    """``group``, ``day``, ``expected`` and ``count`` for the last ``days`` days and as many after them.

    ``daily`` has one row for each group and day with rows; other days count as
    0.  The last days are forecast from those before them only, the coming ones
    from all.  ``count`` is the actual number, null for coming days.  A group
    without rows before the forecast has an expectation of 0.
    """
    first, last = daily.agg(F.min(day), F.max(day)).first()
    if last is None:
        return daily.select(group, day, F.lit(0.0).alias("expected"), count)
    spark, origins = daily.sparkSession, {"test": last - dt.timedelta(days), "next": last}
    calendar = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(day))
    weights = [F.sum(_weight(o, day, half_life)).alias(f"{k}_days") for k, o in origins.items()]
    sums = [F.sum(F.col(count) * _weight(o, day, half_life)).alias(f"{k}_sum") for k, o in origins.items()]
    weekday = F.weekday(day).alias("weekday")
    week = calendar.groupBy(weekday).agg(*weights).join(daily.groupBy(weekday).agg(*sums), "weekday", "left").collect()  # seven rows

    def season(k: str) -> Column:
        """Expected rows on a weekday for each row on an average day, divided by the weight of all days."""
        all_days, all_rows = sum(r[f"{k}_days"] for r in week), sum(r[f"{k}_sum"] or 0.0 for r in week)
        out = F.lit(1.0 / all_days if all_days else 0.0)
        for r in week:
            if r[f"{k}_days"] and all_rows:
                out = F.when(F.weekday(day) == r["weekday"], F.lit((r[f"{k}_sum"] or 0.0) / r[f"{k}_days"] / all_rows)).otherwise(out)
        return out

    levels = daily.groupBy(group).agg(*sums)
    coming = F.col(day) > F.lit(last)
    span = F.sequence(F.lit(last - dt.timedelta(days - 1)), F.lit(last + dt.timedelta(days)))
    rows = levels.withColumn(day, F.explode(span))
    rows = rows.withColumn("expected", F.when(coming, F.col("next_sum") * season("next")).otherwise(F.col("test_sum") * season("test")))
    actual = daily.select(group, day, F.col(count).alias("_actual"))
    found = rows.join(actual, [group, day], "left")
    return found.select(group, day, "expected", F.when(~coming, F.coalesce("_actual", F.lit(0))).cast("long").alias(count))
