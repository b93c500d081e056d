"""Warn while the log streams in when a beat reports an offence unusually often.

Reports are counted per beat, description and six-hour window.  The state of
each group of beats and descriptions holds the counts of the last weeks and the
report ids of windows that still receive rows.  It is kept in Spark's state
store, so a restarted query goes on where it stopped.  A row counts only if it
arrives within half a day, so all earlier days that an alert is compared with
are complete when it is due, and neither the size of batches nor restarts
change an alert.  The log must be read in the order of arrival.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablewright.functions.incident_time import parse_incident_time
from tablewright.functions.text import normalize_description
from tablewright.streaming.incidents import _run, _write_batch

#: Hours of a window, and those after an incident in which its report must arrive.
WINDOW_HOURS, LATEST_HOURS = 6, 12
#: Days that a window is compared with, and the fewest reports of an alert.
DAYS, LEAST = 28, 3
#: Groups of beats and descriptions, each with a state of its own; raise it for larger logs.
GROUPS = 32

_PER_DAY = 24 // WINDOW_HOURS
_WINDOW = ["beat", "description", "window"]
_FOUND = "beat string, description string, window long, reports long, baseline double, raised long"
_RAISED = "beat string, description string, window_start timestamp, reports long, baseline double, raised_at timestamp"


def timely_reports(log: DataFrame) -> DataFrame:
    """Rows with a beat, description and time that arrived in time; ``window`` numbers the windows since 1970."""
    time = parse_incident_time("cdatetime")
    seconds = F.unix_date(F.to_date(time)).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    rows = log.select("beat", normalize_description(F.col("crimedescr")).alias("description"), seconds.alias("seconds"), "report_id", F.unix_micros("received_at").alias("received"))
    lag = F.col("received") - F.col("seconds") * 1_000_000
    rows = rows.where(F.col("beat").isNotNull() & F.col("description").isNotNull() & lag.between(0, LATEST_HOURS * 3_600_000_000))
    return rows.select("beat", "description", F.expr(f"seconds div {WINDOW_HOURS * 3600}").alias("window"), "report_id", "received")


def is_unusual(reports: pd.Series, baseline: np.ndarray) -> pd.Series:
    return (reports >= LEAST) & (reports > baseline + 3 * np.sqrt(baseline))


def _count(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts of one group's new rows, and a row without a beat for the first day seen, when it changes."""
    kept = json.loads(state.get[0]) if state.exists else {"first": None, "counts": [], "open": []}
    rows = pd.concat(list(frames)).sort_values(["received", "report_id"])
    first, latest = int(rows["window"].min()) // _PER_DAY * _PER_DAY, int(rows["received"].max())
    counts = pd.DataFrame([(beat, text, w, n) for beat, text, windows in kept["counts"] for w, n in windows], columns=[*_WINDOW, "reports"])
    seen = pd.DataFrame([(*window, report) for *window, ids in kept["open"] for report in ids], columns=[*_WINDOW, "report_id"])

    # One number for each window of a beat and description; those of the days before are a fixed step below it.
    parts = pd.concat([counts, seen, rows], keys=["counts", "seen", "rows"])
    parts["key"] = parts.groupby(["beat", "description"], sort=False).ngroup().astype("int64") * (1 << 32) + parts["window"].astype("int64")
    counts = parts.loc["counts"].set_index("key")["reports"].astype("int64") if kept["counts"] else pd.Series(dtype="int64")
    reports = parts.loc[parts.index.get_level_values(0) != "counts"].drop_duplicates(["key", "report_id"])
    new = reports[reports.index.get_level_values(0) == "rows"]
    totals = pd.concat([counts, new.groupby("key").size()]).groupby(level=0).sum()

    new = new.assign(reports=counts.reindex(new["key"]).fillna(0).to_numpy().astype("int64") + new.groupby("key").cumcount() + 1)
    due = new[new["reports"] >= LEAST]
    # Rows arrive within half a day, so the days before are complete.
    before = sum(totals.reindex(due["key"] - _PER_DAY * day).fillna(0).to_numpy() for day in range(1, DAYS + 1)) / DAYS
    due = due.assign(baseline=before)[is_unusual(due["reports"], before) & ~is_unusual(due["reports"] - 1, before)]
    alerts = list(due[[*_WINDOW, "reports", "baseline", "received"]].itertuples(index=False, name=None))
    if kept["first"] is None or first < kept["first"]:
        kept["first"] = first
        alerts.append((None, None, first, 0, 0.0, 0))

    # Later rows arrive later; a day is left for files that are slightly out of order.
    now = latest // (WINDOW_HOURS * 3_600_000_000)
    closed, old = now - LATEST_HOURS // WINDOW_HOURS - 1 - _PER_DAY, now - (DAYS + 2) * _PER_DAY
    named = parts.drop_duplicates("key").set_index("key")[_WINDOW]
    recent, open_ = defaultdict(list), defaultdict(list)
    numbers = named.join(totals.rename("reports"), how="inner")
    for beat, text, window, n in numbers[numbers["window"] >= old].itertuples(index=False, name=None):
        recent[beat, text].append((window, int(n)))
    for *window, report in reports.loc[reports["window"] >= closed, [*_WINDOW, "report_id"]].itertuples(index=False, name=None):
        open_[tuple(window)].append(int(report))
    kept["counts"], kept["open"] = ([(*key, values) for key, values in x.items()] for x in (recent, open_))
    state.update((json.dumps(kept),))
    yield pd.DataFrame(alerts, columns=[c.split()[0] for c in _FOUND.split(", ")])


def raise_alerts(stream: DataFrame, alerts_path: str, days_path: str, checkpoint: str, every: str | None = None, groups: int = GROUPS, state_partitions: int | None = None):
    """Write each alert as soon as it is due; none in the first ``DAYS`` days of the log.

    An alert is due when the distinct reports of a window reach ``LEAST`` and
    exceed their mean over the same hours of the ``DAYS`` days before by three
    times its root.  ``days_path`` keeps the first day seen.  Each batch
    replaces its own part of both tables when it is run again.
    """
    grouped = timely_reports(stream).withColumn("group", F.pmod(F.xxhash64("beat", "description"), F.lit(groups))).groupBy("group")
    found = grouped.applyInPandasWithState(_count, _FOUND, "state string", "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(batch.where(F.col("beat").isNull()).select("window"), days_path, batch_id)
            first = batch.sparkSession.read.schema("window long").parquet(days_path).agg(F.min("window")).first()[0]
            due = batch.where(F.col("beat").isNotNull() & (F.col("window") >= F.lit((first or 0) + DAYS * _PER_DAY)))
            start = F.timestamp_seconds(F.col("window") * WINDOW_HOURS * 3600).alias("window_start")
            _write_batch(due.select("beat", "description", start, "reports", "baseline", F.timestamp_micros("raised").alias("raised_at")), alerts_path, batch_id)
        finally:
            batch.unpersist()

    return _run(stream.sparkSession, found.writeStream.outputMode("append").foreachBatch(write), checkpoint, every, state_partitions)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(_RAISED).parquet(alerts_path).select(*(c.split()[0] for c in _RAISED.split(", ")))
