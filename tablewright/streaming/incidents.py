"""Streaming incident jobs: running counts, hourly totals and ranking, report ingest, validation.

The source is a folder into which the incident log lands as Parquet files in
arrival (``received_at``) order; Spark's file source picks new files up in
micro-batches.  Every query keeps its progress (offsets, commits and state) in
a checkpoint folder, so a stopped query restarted on the same checkpoint
resumes where it stopped: no row is counted twice or missed.

No watermark is set: late rows are counted like any other.  The price is
state that grows with the number of groups (descriptions, hours, distinct
rows).  The keys of validated rows are kept on disk; for other large state use
the RocksDB state store provider on a cluster.

Results are written with ``foreachBatch`` in ways that make a replayed batch
harmless: aggregate results overwrite the result table as a whole (they are
small: one row per description or hour), report rows are merged by id with
an idempotent upsert, and validated rows are written to per-batch partitions
replaced on replay.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.functions.incident_time import hour_of_incident
from tablewright.operators import quality, ranking
from tablewright.plans import incidents
from tablewright.session import remove_own_folder

BATCH_COL = "batch_id"
#: Rows equal in these are copies.
ROW_KEY = ["report_id", "received_at"]
#: Keeps state that grows with the log on disk instead of in memory.
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_incident_stream(
    spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = 1
) -> DataFrame:
    """The incident files landing in ``source_dir``, oldest first, ``files_per_batch`` per micro-batch.

    With None, a micro-batch takes all files that have landed.  Use it where an
    arrival has many files: each micro-batch has a cost of its own, and a merge
    may rewrite the whole report table.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(
    spark: SparkSession,
    writer,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery | None:
    """Start the query on ``checkpoint``.

    By default it processes everything available now, in as many micro-batches
    as the source allows, and stops.  With ``every`` (for example
    ``"1 minute"``) it keeps running with that processing-time trigger and the
    started query is returned; stopping it and starting again on the same
    checkpoint resumes where it stopped.

    ``state_partitions`` sets the number of state-store partitions of a new
    checkpoint (Spark records it there and keeps it on restart); small state,
    such as one row per hour, needs few.  Otherwise the session's
    ``spark.sql.shuffle.partitions`` is used.  ``settings`` are further session
    settings that hold for this query only.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every is not None else writer.trigger(availableNow=True)
    settings = dict(settings or {})
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    query: StreamingQuery = _start(spark, writer, settings)
    if every is not None:
        return query
    query.awaitTermination()
    for progress in query.recentProgress:
        _log_progress(progress)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return None


def _start(spark: SparkSession, writer, settings: dict[str, str]) -> StreamingQuery:
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        # The query copies the session's settings when it starts.
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _log_progress(progress) -> None:
    import logging

    logging.getLogger("tablewright.streaming").info(
        "batch %s: %s rows, %s", progress.get("batchId"), progress.get("numInputRows"), progress.get("durationMs")
    )


def _overwrite_table(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(path)

    return write


def running_description_counts(stream: DataFrame) -> DataFrame:
    """Rows per verbatim description so far (null is one group)."""
    return stream.groupBy("crimedescr").agg(F.count(F.lit(1)).alias("count"))


def running_hour_totals(stream: DataFrame) -> DataFrame:
    """Rows per hour of the day so far; unknown times as the null hour."""
    return stream.select(hour_of_incident("cdatetime").alias("hour")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("total")
    )


def count_descriptions(
    stream: DataFrame, result_path: str, checkpoint: str, every: str | None = None, state_partitions: int | None = None
):
    """Keep the running description counts in the table at ``result_path``."""
    writer = running_description_counts(stream).writeStream.outputMode("complete").foreachBatch(
        _overwrite_table(result_path)
    )
    return _run(stream.sparkSession, writer, checkpoint, every, state_partitions)


def total_hours(
    stream: DataFrame, result_path: str, checkpoint: str, every: str | None = None, state_partitions: int | None = None
):
    """Keep the running hourly totals in the table at ``result_path``."""
    writer = running_hour_totals(stream).writeStream.outputMode("complete").foreachBatch(
        _overwrite_table(result_path)
    )
    return _run(stream.sparkSession, writer, checkpoint, every, state_partitions)


def rank_busiest_hours(
    stream: DataFrame, result_path: str, checkpoint: str, every: str | None = None, state_partitions: int | None = None
):
    """Keep the ranking of hours by incidents (at most 25 rows) in the table at ``result_path``."""
    writer = running_hour_totals(stream).writeStream.outputMode("complete").foreachBatch(
        _overwrite_table(result_path, ranking.rank_hours)
    )
    return _run(stream.sparkSession, writer, checkpoint, every, state_partitions)


def rank_top_descriptions(
    stream: DataFrame,
    result_path: str,
    checkpoint: str,
    top: int = 10,
    every: str | None = None,
    state_partitions: int | None = None,
):
    """Keep the ``top`` most frequent descriptions, ties included, in the table at ``result_path``.

    The state holds the full count of every description, so one that leaves the
    top and returns later loses nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(F.col("crimedescr").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ranked = ranking.top_with_ties(counts, "count", top).select("crimedescr", "count", "rank")
            ranked.write.mode("overwrite").parquet(result_path)
        finally:
            counts.unpersist()

    writer = running_description_counts(stream).writeStream.outputMode("complete").foreachBatch(write)
    return _run(stream.sparkSession, writer, checkpoint, every, state_partitions)


def ingest_reports(
    stream: DataFrame, table_path: str, checkpoint: str, buckets: int = incidents.REPORT_BUCKETS, every: str | None = None
):
    """Upsert each micro-batch into the stored report table by report_id.

    The upsert keeps the version with the greatest ``received_at`` and is
    idempotent, so a batch replayed after a failure changes nothing.  Bucket
    versions that this run wrote are removed one merge after they were
    replaced, so that a reader of the table has time to finish.
    """
    spark = stream.sparkSession
    if not _table_exists(spark, table_path, stream.schema):
        empty = spark.createDataFrame([], stream.schema)
        incidents.store_report_table(empty, table_path, buckets)

    written: dict[int, list[str]] = {}  # this run's version folders of each bucket

    def upsert(batch: DataFrame, batch_id: int) -> None:
        for bucket, folder in incidents.upsert_reports(batch.sparkSession, table_path, batch, buckets).items():
            own = written.setdefault(bucket, [])
            own.append(folder)
            if len(own) > 2:
                remove_own_folder(spark, own.pop(0))

    return _run(spark, stream.writeStream.foreachBatch(upsert), checkpoint, every)


def _table_exists(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Whether a table folder exists at ``path`` (an empty partitioned table counts)."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def validate_reports(
    stream: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
):
    """Validate each arriving row; ok rows to the clean table, the rest with their status to quarantine.

    Row checks (time text, description) come first and need no state.  A row
    passing them is ``ok`` the first time its exact content is seen and
    ``repeat`` afterwards.  Spark's streaming ``dropDuplicates`` keeps the keys of
    seen rows in the state store, on disk, and emits each once, in the batch where
    it first arrives; the stream carries those first sightings next to the raw
    rows, and each batch turns both into statuses with one aggregation.
    Each batch's output goes to ``batch_id`` partitions of the two tables, which
    a replayed batch replaces.
    """
    columns = stream.columns
    checked = stream.withColumn("_failure", quality.first_failure())
    firsts = (
        checked.where(F.col("_failure").isNull())
        .select(*ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .withColumn("_first", F.lit(True))
    )
    combined = checked.withColumn("_first", F.lit(False)).unionByName(firsts, allowMissingColumns=True)

    def write_statuses(batch: DataFrame, batch_id: int) -> None:
        copies = count_copies(batch, columns).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clean, failed = batch_statuses(copies, columns)
            _write_batch(clean, clean_path, batch_id)
            _write_batch(failed, quarantine_path, batch_id)
        finally:
            copies.unpersist()

    return _run(
        stream.sparkSession,
        combined.writeStream.outputMode("append").foreachBatch(write_statuses),
        checkpoint,
        every,
        state_partitions,
        {"spark.sql.streaming.stateStore.providerClass": STATE_ON_DISK},
    )


def count_copies(batch: DataFrame, columns: list[str]) -> DataFrame:
    """Each distinct row of a micro-batch with its number of ``_copies`` and whether it is ``_new``.

    ``batch`` holds the raw rows (``_first`` false, ``_failure`` set by the row
    checks) and the keys first seen in this batch (``_first`` true).
    """
    others = [F.any_value(c, F.lit(True)).alias(c) for c in columns if c not in ROW_KEY]
    counts = [F.count_if(~F.col("_first")).alias("_copies"), F.max("_first").alias("_new")]
    return batch.groupBy(*ROW_KEY, "_failure").agg(*others, *counts)


def batch_statuses(copies: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(clean rows, failing rows with ``status``) of one micro-batch, from its ``count_copies``."""
    clean = copies.where("_new").select(*columns)
    extra = copies.withColumn("_extra", F.col("_copies") - F.col("_new").cast("long"))
    failed = extra.withColumn("status", F.coalesce("_failure", F.lit("repeat"))).where(F.col("_extra") > 0)
    return clean, quality.expand_counts(failed, "_extra", [*columns, "status"])


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def read_validated(spark: SparkSession, clean_path: str, quarantine_path: str) -> DataFrame:
    """``report_id, received_at, status`` of every validated row."""
    schema = "report_id long, received_at timestamp, status string"  # either table may have no files
    columns = ["report_id", "received_at", "status"]  # the batch folders would add their number
    clean = spark.read.schema(schema).parquet(clean_path).withColumn("status", F.lit("ok"))
    failed = spark.read.schema(schema).parquet(quarantine_path)
    return clean.select(columns).unionByName(failed.select(columns))
