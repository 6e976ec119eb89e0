"""Structured Streaming jobs: continuous ingest, overdue openings, failed-logon alerts.

Every stream keeps its progress in a checkpoint folder, so a stopped query
restarted with the same folder resumes where it stopped.  Sinks are written
from ``foreachBatch`` in a way that makes a replayed micro-batch harmless:

* ingest streams append only keys the clean table lacks (the batch ingest's
  own loader), so each ``move_id`` / ``event_id`` is written once however
  late or often its copies arrive;
* aggregating streams run in update mode and overwrite the partition of
  their batch id, and readers take each key's row from its latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanbook.plans import ingest
from loanbook.sources.sinks import overwrite_partitions, read_if_exists
from loanbook.sources.tables import SCHEMAS


def checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Where stream progress is kept: ``spark.checkpoint.dir`` if set, else ``fallback``."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf.rstrip("/") if conf else fallback


def _source(spark: SparkSession, table: str, path: str, files_per_trigger: int | None) -> DataFrame:
    """A stream over the files of ``path``: a folder, or one file (its folder, filtered to it)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(stream: DataFrame, handler, checkpoint: str, output_mode: str, until_caught_up: bool, name: str):
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_stream(
    spark: SparkSession,
    spec: ingest.IngestSpec,
    source_path: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Stream raw files of ``spec.table`` into its clean and quarantine tables.

    Files are taken in arrival order; each micro-batch is validated, split and
    loaded like a batch ingest.  ``until_caught_up`` processes what has
    arrived and stops (``availableNow``); otherwise the query keeps running.
    """
    stream = _source(spark, spec.table, source_path, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.load(batch, spec, clean_path, quarantine_path)

    return _start(stream, handle, checkpoint, "append", until_caught_up, f"ingest_{spec.table}")


# --- overdue openings -------------------------------------------------------

EPISODE_KEY = ["agr_id", "part", "kind", "fee_id", "start_date"]
OPENINGS_SCHEMA = (
    "agr_id BIGINT, part INT, kind STRING, fee_id BIGINT, start_date DATE, "
    "first_amount DECIMAL(22,2), closed BOOLEAN, batch_id BIGINT"
)


def overdue_openings_stream(
    spark: SparkSession,
    source_path: str,
    openings_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Per overdue episode: its opening amount and whether it has closed, kept current.

    ``first_amount`` is the largest amount at the episode's earliest state
    date and ``closed`` is true once a zero-amount row has arrived; both are
    idempotent aggregates, so repeated rows change nothing.  The running
    state is Spark's streaming aggregation state; every micro-batch writes
    the episodes it changed.
    """
    rows = _source(spark, "overdue_history", source_path, files_per_trigger)
    agg = rows.groupBy(*EPISODE_KEY).agg(
        F.min(F.struct(F.col("state_date"), (-F.col("amount")).alias("neg_amount"))).alias("first"),
        F.max(F.col("amount") == 0).alias("closed"),
    )
    current = agg.select(
        *EPISODE_KEY,
        (-F.col("first.neg_amount")).cast("decimal(22,2)").alias("first_amount"),
        "closed",
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), openings_path, ["batch_id"])

    return _start(current, handle, checkpoint, "update", until_caught_up, "overdue_openings")


def read_overdue_openings(spark: SparkSession, openings_path: str) -> DataFrame:
    """The current state of every episode seen so far (each key's latest batch)."""
    rows = read_if_exists(spark, openings_path, OPENINGS_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], OPENINGS_SCHEMA).drop("batch_id")
    latest = rows.groupBy(*EPISODE_KEY).agg(F.max_by(F.struct("first_amount", "closed"), "batch_id").alias("s"))
    return latest.select(*EPISODE_KEY, "s.first_amount", "s.closed")


# --- failed logon bursts ----------------------------------------------------

BURSTS_SCHEMA = "username STRING, window_start TIMESTAMP, host STRING, n_failed BIGINT, batch_id BIGINT"


def failed_logon_stream(
    spark: SparkSession,
    source_path: str,
    bursts_path: str,
    checkpoint: str,
    window: str = "10 minutes",
    files_per_trigger: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Failed logons per user in tumbling event-time windows aligned to the hour.

    Failed attempts are ``LOGON`` rows with a non-zero return code and a
    user name.  Every micro-batch stores its own counts per user, window and
    host; readers add them up, so a row counts however late it arrives and the
    stream keeps no state.
    """
    logons = _source(spark, "logons", source_path, files_per_trigger)
    failed = logons.where(
        (F.col("action") == "LOGON") & (F.col("returncode") != 0) & F.col("username").isNotNull()
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("username", F.window("ts", window).alias("w"), "host").agg(F.count("*").alias("n_failed"))
        counts = counts.select("username", F.col("w.start").alias("window_start"), "host", "n_failed")
        overwrite_partitions(counts.withColumn("batch_id", F.lit(batch_id)), bursts_path, ["batch_id"])

    return _start(failed, handle, checkpoint, "append", until_caught_up, "failed_logons")


def read_failed_logon_bursts(spark: SparkSession, bursts_path: str, threshold: int = 5) -> DataFrame:
    """Users and windows with at least ``threshold`` failed logons over all batches."""
    rows = read_if_exists(spark, bursts_path, BURSTS_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], BURSTS_SCHEMA)
    windows = rows.groupBy("username", "window_start").agg(
        F.sum("n_failed").alias("n_failed"), F.countDistinct("host").alias("n_hosts")
    )
    return windows.where(F.col("n_failed") >= threshold)
