"""Incident-log jobs: counts by offence and hour, rankings, current versions, validation, sketches.

The incident log (``incident_reports``) has one row per report as delivered:
exact repeats and later corrections (larger ``received_at``) included.  Time
text is ``M/d/yy H:mm`` wall-clock time (see ``tablewright.functions.incident_time``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tablewright.functions.incident_time import hour_of_incident, parse_incident_time
from tablewright.functions.text import normalize_description
from tablewright.operators import anomalies, counting, density, forecasts, near_repeats, patterns, quality, ranking, sketches, versions
from tablewright.session import stored, work_path
from tablewright.sources import csv_files
from tablewright.sources.tables import read_table

INCIDENTS = "incident_reports"
INCIDENT_COLUMNS = [
    "report_id", "cdatetime", "address", "district", "beat", "grid",
    "crimedescr", "ucr_ncic_code", "latitude", "longitude", "received_at",
]


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INCIDENTS)


# ---------------------------------------------------------------- SQL statements
# The incident time in DuckDB: the whole text must match the pattern, then it
# is parsed; impossible dates and times give null.
INCIDENT_TIME_SQL = (
    r"CASE WHEN regexp_full_match(cdatetime, '(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})') "
    r"THEN try_strptime(cdatetime, '%m/%d/%y %H:%M') END"
)
INCIDENT_HOUR_SQL = f"CAST(hour({INCIDENT_TIME_SQL}) AS INTEGER)"

COUNT_BY_DESCRIPTION_SQL = """
SELECT crimedescr, count(*) AS count FROM incident_reports GROUP BY crimedescr
"""

PARSE_DATETIME_SQL = f"""
SELECT report_id, received_at, cdatetime, {INCIDENT_TIME_SQL} AS occurred FROM incident_reports
"""

HOUR_OF_DAY_SQL = f"""
SELECT report_id, received_at, {INCIDENT_HOUR_SQL} AS hour FROM incident_reports
"""

COUNT_BY_HOUR_SQL = f"""
SELECT {INCIDENT_HOUR_SQL} AS hour, count(*) AS total FROM incident_reports GROUP BY 1
"""

BUSIEST_HOURS_SQL = f"""
WITH totals AS (
  SELECT {INCIDENT_HOUR_SQL} AS hour, count(*) AS total FROM incident_reports GROUP BY 1
)
SELECT hour, total,
       CASE WHEN hour IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY hour IS NULL ORDER BY total DESC) AS INTEGER) END AS rank
FROM totals
ORDER BY hour IS NULL, total DESC, hour
"""

TOP_HOURS_SQL = f"""
WITH totals AS (
  SELECT {INCIDENT_HOUR_SQL} AS hour, count(*) AS total FROM incident_reports GROUP BY 1
), ranked AS (
  SELECT hour, total, CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS rank
  FROM totals WHERE hour IS NOT NULL
)
SELECT hour, total, rank FROM ranked WHERE rank <= 3
"""

HOURLY_COUNTS_BY_DESCRIPTION_SQL = f"""
SELECT crimedescr, {INCIDENT_HOUR_SQL} AS hour, count(*) AS total
FROM incident_reports GROUP BY 1, 2
"""

BUSIEST_HOUR_PER_DESCRIPTION_SQL = f"""
WITH hourly AS (
  SELECT crimedescr, {INCIDENT_HOUR_SQL} AS hour, count(*) AS total
  FROM incident_reports GROUP BY 1, 2
), known AS (
  SELECT *, max(total) OVER (PARTITION BY crimedescr) AS best,
            sum(total) OVER (PARTITION BY crimedescr) AS rows_known
  FROM hourly WHERE hour IS NOT NULL
)
SELECT crimedescr, hour, total, CAST(total AS DOUBLE) / rows_known AS share
FROM known WHERE total = best
"""

TOP_DESCRIPTIONS_SQL = """
WITH counts AS (
  SELECT crimedescr, count(*) AS count FROM incident_reports
  WHERE crimedescr IS NOT NULL GROUP BY crimedescr
), ranked AS (
  SELECT crimedescr, count, CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank FROM counts
)
SELECT crimedescr, count, rank FROM ranked WHERE rank <= 10
"""

_CURRENT_VERSIONS_SQL = """
WITH per_report AS (
  SELECT report_id, count(DISTINCT received_at) AS versions, max(received_at) AS latest
  FROM incident_reports GROUP BY report_id
), current AS (
  SELECT DISTINCT r.*, p.versions
  FROM incident_reports r JOIN per_report p
    ON r.report_id = p.report_id AND r.received_at = p.latest
)
"""

LATEST_INCIDENT_VERSIONS_SQL = _CURRENT_VERSIONS_SQL + """
SELECT report_id, cdatetime, address, district, beat, grid, crimedescr, ucr_ncic_code,
       latitude, longitude, received_at, versions
FROM current
"""

CURRENT_REPORTS_SQL = _CURRENT_VERSIONS_SQL + """
SELECT report_id, cdatetime, address, district, beat, grid, crimedescr, ucr_ncic_code,
       latitude, longitude, received_at
FROM current
"""

COUNT_BY_DESCRIPTION_LATEST_SQL = _CURRENT_VERSIONS_SQL + """
SELECT crimedescr, count(*) AS count FROM current GROUP BY crimedescr
"""

INCIDENT_QUARANTINE_SQL = f"""
WITH checked AS (
  SELECT *,
         CASE WHEN ({INCIDENT_TIME_SQL}) IS NULL THEN 'bad_time'
              WHEN crimedescr IS NULL OR regexp_full_match(crimedescr, '[\\s\\p{{Z}}]*') THEN 'no_description'
         END AS failure
  FROM incident_reports
)
SELECT report_id, received_at,
       coalesce(failure,
                CASE WHEN row_number() OVER (
                       PARTITION BY failure, report_id, cdatetime, address, district, beat, grid,
                                    crimedescr, ucr_ncic_code, latitude, longitude, received_at) = 1
                     THEN 'ok' ELSE 'repeat' END) AS status
FROM checked
"""

INCIDENT_HOTSPOTS_SQL = _CURRENT_VERSIONS_SQL + """
, cells AS (
  SELECT CAST(floor(200 * latitude) AS INTEGER) AS cell_lat, CAST(floor(200 * longitude) AS INTEGER) AS cell_lon,
         count(*) AS reports
  FROM current
  WHERE NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY ALL
), overall AS (
  SELECT CAST(count(*) AS DOUBLE) AS n, avg(reports) AS m, stddev_pop(reports) AS d FROM cells
), blocks AS (
  SELECT c.cell_lat, c.cell_lon, c.reports, CAST(count(*) AS DOUBLE) AS w, CAST(sum(o.reports) AS DOUBLE) AS s
  FROM cells c JOIN cells o
    ON o.cell_lat BETWEEN c.cell_lat - 1 AND c.cell_lat + 1 AND o.cell_lon BETWEEN c.cell_lon - 1 AND c.cell_lon + 1
  GROUP BY ALL
)
SELECT cell_lat, cell_lon, reports,
       CASE WHEN d > 0 AND w < n THEN round((s - w * m) / (d * sqrt((n * w - w * w) / (n - 1))), 6) END AS z
FROM blocks, overall
"""

WRITE_CSV_SQL = """
SELECT report_id, cdatetime, address, district, beat, grid, crimedescr, ucr_ncic_code,
       latitude, longitude, received_at
FROM incident_reports
"""


# ---------------------------------------------------------------- jobs
def count_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per offence description exactly as recorded (every row, null as one group)."""
    return counting.count_by_category(read_incidents(spark, data_dir), "crimedescr")


def parse_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's time text next to its wall-clock ``timestamp_ntz`` (null when it does not parse)."""
    return read_incidents(spark, data_dir).select(
        "report_id", "received_at", "cdatetime", parse_incident_time("cdatetime").alias("occurred")
    )


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's hour of the day as written, null for an unknown time."""
    return read_incidents(spark, data_dir).select(
        "report_id", "received_at", hour_of_incident("cdatetime").alias("hour")
    )


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per hour of the day pooled over all dates; unknown times as the null hour."""
    return counting.count_by_hour(read_incidents(spark, data_dir))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of the day ranked by incidents (ties share a rank), the unknown-time row last."""
    return ranking.rank_hours(counting.count_by_hour(read_incidents(spark, data_dir)))


def top_hours(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` busiest known hours, with every hour tied at the cut."""
    totals = counting.count_by_hour(read_incidents(spark, data_dir)).where(F.col("hour").isNotNull())
    return ranking.top_with_ties(totals, "total", top).select("hour", "total", "rank")


def hourly_counts_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per (offence description, hour of day)."""
    return counting.hourly_counts(read_incidents(spark, data_dir), "crimedescr")


def busiest_hour_per_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each offence description, its busiest hour or hours and their share of its known-time rows."""
    return counting.busiest_hour_per_group(read_incidents(spark, data_dir), "crimedescr")


def top_descriptions(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequent descriptions with ranks, every description tied at the cut kept."""
    counts = counting.count_by_category(read_incidents(spark, data_dir), "crimedescr").where(
        F.col("crimedescr").isNotNull()
    )
    return ranking.top_with_ties(counts, "count", top).select("crimedescr", "count", "rank")


def count_by_description_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per normal form of the description, so variant spellings of one offence fall together."""
    return counting.count_by_normal_form(read_incidents(spark, data_dir), "crimedescr")


def latest_incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each report and how many distinct versions it had."""
    return versions.latest_versions(read_incidents(spark, data_dir))


def count_by_description_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per description counted over current versions only."""
    # Only the three columns the count needs travel through the shuffles.
    log = read_incidents(spark, data_dir).select("report_id", "received_at", "crimedescr")
    current = versions.latest_versions(log, versions_col=None)
    return counting.count_by_category(current, "crimedescr")


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot-spot score of every map cell of 0.005 degrees that has reports, over current versions only."""
    log = read_incidents(spark, data_dir).select("report_id", "received_at", "latitude", "longitude")
    return anomalies.hot_cells(versions.latest_versions(log, versions_col=None))


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of any shape in which current reports lie densely, with the scattered reports set apart."""
    return density.density_clusters(versions.latest_versions(read_incidents(spark, data_dir), versions_col=None))


def incident_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an offence was reported far more often than in the four weeks before, over current versions only."""
    log = read_incidents(spark, data_dir).select("report_id", "received_at", "crimedescr", "cdatetime")
    current = versions.latest_versions(log, versions_col=None)
    day = F.to_date(parse_incident_time("cdatetime")).alias("day")
    # Spellings are brought to their normal form after counting: once per spelling and day.
    by_spelling = current.groupBy("crimedescr", day).agg(F.count(F.lit(1)).alias("reports"))
    daily = (
        by_spelling.where(F.col("day").isNotNull())
        .select(normalize_description(F.col("crimedescr")).alias("description"), "day", "reports")
        .where(F.col("description").isNotNull())
        .groupBy("description", "day")
        .agg(F.sum("reports").alias("reports"))
    )
    return anomalies.daily_spikes(daily, "description")


def forecast_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected reports of each offence for the coming four weeks, and for the last four as a test, over current versions only."""
    log = read_incidents(spark, data_dir).select("report_id", "received_at", "crimedescr", "cdatetime")
    day = F.to_date(parse_incident_time("cdatetime"))
    current = versions.latest_versions(log, versions_col=None).select("crimedescr", day.alias("day"), F.expr("unix_micros(received_at) div 86400000000").alias("received"))
    by_spelling = current.where(F.unix_date("day") <= F.col("received")).groupBy("crimedescr", "day").agg(F.count(F.lit(1)).alias("reports"))
    spelled = by_spelling.select(normalize_description(F.col("crimedescr")).alias("description"), "day", "reports")
    daily = spelled.where(F.col("description").isNotNull()).groupBy("description", "day").agg(F.sum("reports").alias("reports"))
    return forecasts.forecast_days(stored(daily, "daily-reports"), "description")


def incident_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence, beat, weekday and time of day that go together more than chance explains, over current versions only."""
    log = read_incidents(spark, data_dir).select("report_id", "received_at", "crimedescr", "beat", "cdatetime")
    current = versions.latest_versions(log, versions_col=None).withColumn("time", parse_incident_time("cdatetime"))
    parts = ["beat", (F.weekday("time") + 1).alias("weekday"), F.expr("int(hour(time) div 6 * 6)").alias("hour_from")]
    by_spelling = current.where("time IS NOT NULL AND beat IS NOT NULL").groupBy("crimedescr", *parts).agg(F.count(F.lit(1)).alias("reports"))
    spelled = by_spelling.withColumn("description", normalize_description(F.col("crimedescr"))).where(F.col("description").isNotNull())
    names = ["description", "beat", "weekday", "hour_from"]
    return patterns.frequent_combinations(stored(spelled.groupBy(*names).agg(F.sum("reports").alias("reports")), "pattern-counts"), names)


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether incidents of an offence are followed by others nearby within a week more often than chance explains, over current versions only.

    Map cells measure 0.002 degrees; nearby means the same cell or one that touches it.
    """
    log = read_incidents(spark, data_dir).select("report_id", "received_at", "crimedescr", "cdatetime", "latitude", "longitude")
    current = versions.latest_versions(log, versions_col=None).withColumn("day", F.unix_date(F.to_date(parse_incident_time("cdatetime"))))
    valid = current.where(F.col("day").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    cell = [F.floor(F.lit(500.0) * F.col(c)).alias(name) for c, name in (("latitude", "cell_lat"), ("longitude", "cell_lon"))]
    by_spelling = valid.groupBy("crimedescr", *cell, "day").agg(F.count(F.lit(1)).alias("events"), F.min("report_id").alias("low"))
    spelled = by_spelling.withColumn("description", normalize_description(F.col("crimedescr"))).where(F.col("description").isNotNull())
    counts = spelled.groupBy("description", "cell_lat", "cell_lon", "day").agg(F.sum("events").alias("events"), F.min("low").alias("low"))
    return near_repeats.near_repeats(stored(counts, "place-day-counts"), "description").withColumnRenamed("events", "reports")


def store_quarantine(statuses: DataFrame, base_path: str) -> tuple[str, str]:
    """Store ``ok`` rows as the clean table and the others, with their status, as the quarantine table.

    One write, partitioned by ``table``: ``<base>/table=clean`` and
    ``<base>/table=quarantine`` are each a table of their own.  Writing both
    from one pass avoids computing the statuses twice or caching them.
    """
    kind = F.when(F.col("status") == "ok", F.lit("clean")).otherwise(F.lit("quarantine"))
    statuses.withColumn("table", kind).write.mode("overwrite").partitionBy("table").parquet(base_path)
    return f"{base_path}/table=clean", f"{base_path}/table=quarantine"


def incident_quarantine(spark: SparkSession, data_dir: str, base_path: str | None = None) -> DataFrame:
    """Validate every row; store clean rows and failing rows apart; return ``report_id, received_at, status``."""
    incidents = read_incidents(spark, data_dir)
    statuses = quality.quarantine_status(incidents, out_cols=tuple(incidents.columns))
    base_path = base_path or work_path(spark, "incident_validation")
    store_quarantine(statuses, base_path)
    # Both tables are read through their folder: either may have no rows and so no files.
    return spark.read.schema(statuses.schema).parquet(base_path).select("report_id", "received_at", "status")


def approx_distinct_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass estimate of the number of distinct descriptions, within 5% relative error."""
    return sketches.approx_distinct(read_incidents(spark, data_dir), "crimedescr", 0.05, "distinct_estimate")


def approx_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass estimate of the number of distinct report ids, within 2% relative error."""
    return sketches.approx_distinct(read_incidents(spark, data_dir), "report_id", 0.02, "reports_estimate")


def approx_top_descriptions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent descriptions with counts estimated by a frequent-items sketch."""
    return sketches.approx_top(read_incidents(spark, data_dir), "crimedescr", k, 0.001)


def write_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the log as a folder of headed CSV files (replacing earlier content) and read it back."""
    incidents = read_incidents(spark, data_dir)
    out = out or work_path(spark, "incidents_csv")
    csv_files.write_csv(incidents, out)
    return csv_files.read_csv_exact(spark, out, incidents.schema)


# ---------------------------------------------------------------- stored report table
# The report table is stored as Parquet partitioned by a hash bucket of
# report_id and, below it, the version of the bucket.  A merge reads and writes
# only the buckets its batch touches, each as a new version; readers take the
# newest version of every bucket.
REPORT_BUCKETS = 16
BUCKET_COL = "report_bucket"
VERSION_COL = "bucket_version"


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET_COL, F.pmod(F.xxhash64("report_id"), F.lit(buckets)).cast("int"))


def _newest_versions(table: DataFrame) -> dict[int, int]:
    """The newest version of each bucket; no column of the files is read."""
    newest = table.groupBy(BUCKET_COL).agg(F.max(VERSION_COL))
    return {bucket: version for bucket, version in newest.collect()}  # one row per bucket


def _at_versions(table: DataFrame, newest: dict[int, int]) -> DataFrame:
    buckets_at: dict[int, list[int]] = {}
    for bucket, version in newest.items():
        buckets_at.setdefault(version, []).append(bucket)
    chosen = F.lit(False)
    for version, buckets in buckets_at.items():
        chosen = chosen | ((F.col(VERSION_COL) == version) & F.col(BUCKET_COL).isin(buckets))
    return table.where(chosen).drop(BUCKET_COL, VERSION_COL)


def _stored_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields)).add(BUCKET_COL, IntegerType()).add(VERSION_COL, IntegerType())


def read_report_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The reports stored at ``path`` as of now (``schema``: the report columns, for a table that may be empty)."""
    reader = spark.read if schema is None else spark.read.schema(_stored_schema(schema))
    table = reader.parquet(path)
    return _at_versions(table, _newest_versions(table))


def store_report_table(df: DataFrame, path: str, buckets: int = REPORT_BUCKETS) -> None:
    """Write a report table (one row per report_id) partitioned by report bucket, replacing it."""
    rows = _with_bucket(df.select(*INCIDENT_COLUMNS), buckets).withColumn(VERSION_COL, F.lit(0))
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy(BUCKET_COL, VERSION_COL).parquet(path)


def upsert_reports(spark: SparkSession, path: str, batch: DataFrame, buckets: int = REPORT_BUCKETS) -> dict[int, str]:
    """Merge ``batch`` into the stored report table at ``path`` by report_id; return the folder written for each bucket.

    Reports absent from the table are inserted; a stored row is replaced when
    the batch holds a version with a greater ``received_at``.  Only the buckets
    the batch touches are read and written, each as a new version beside the
    one it replaces.  A version's folder is moved into place whole, so a merge
    that stops halfway leaves every bucket as it was or merged, and merging the
    same batch again completes it.  One merge may run at a time.

    Replaced versions stay on disk; whoever merges many batches may remove them
    once no reader uses them.
    """
    incoming = _with_bucket(batch.select(*INCIDENT_COLUMNS), buckets).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = [r[0] for r in incoming.select(BUCKET_COL).distinct().collect()]  # at most `buckets` values
        if not touched:
            return {}
        table = spark.read.schema(_stored_schema(batch.select(*INCIDENT_COLUMNS).schema)).parquet(path)
        newest = _newest_versions(table)
        version = 1 + max(newest.values(), default=-1)
        stored = _at_versions(table, {b: v for b, v in newest.items() if b in touched})
        merged = versions.merge_latest(stored, incoming.drop(BUCKET_COL))
        (
            _with_bucket(merged, buckets)
            .withColumn(VERSION_COL, F.lit(version))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(BUCKET_COL, VERSION_COL)
            .parquet(path)
        )
        return {b: f"{path}/{BUCKET_COL}={b}/{VERSION_COL}={version}" for b in touched}
    finally:
        incoming.unpersist()
