"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright import session


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the checkpoint folder and read it back, then let go of the shuffles that made it.

    Spark deletes a shuffle's files only once its plan is collected as garbage,
    by default every half hour, so those of large steps would pile up.
    """
    out = session.stored(df, name)
    df.sparkSession._jvm.System.gc()
    return out


class Versions:
    """Stored tables by name, of which only the last version stays on disk.

    For steps that are repeated, each on the result of the one before.  Only
    folders written by the same object are removed.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._paths = spark, {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df``, read it back, and remove the last version, which ``df`` may still have read."""
        path = session.work_path(self._spark, name)
        out = session.stored_at(df, path)
        self.remove(name)
        self._paths[name] = path
        self._spark._jvm.System.gc()
        return out

    def remove(self, *names: str) -> None:
        """Remove tables that no later step reads."""
        for path in [self._paths.pop(name) for name in names if name in self._paths]:
            session.remove_own_folder(self._spark, path)
