"""Writing job outputs: partition replacement, merges into partitioned tables.

Every job table is Parquet partitioned by a column that its reruns replace
(a month, a report date, a branch).  Writes use Spark's dynamic partition
overwrite: tasks write into a staging folder and the partitions present in the
output are swapped in only when the whole job commits.  A job that stops part
way leaves the previous partitions in place, and a rerun replaces exactly the
partitions it produces, so reruns are idempotent.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Upper bound on rows per written file, so a large partition is split into
# files of bounded size instead of one file per writing task.
MAX_RECORDS_PER_FILE = 5_000_000


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; keep the rest."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_day(df: DataFrame, path: str, day: dt.date) -> None:
    """Replace what ``path`` holds for ``day`` (column ``as_of``) by ``df``, which may have no rows.

    Replacing partitions leaves the old rows of a day alone when there are no
    new ones. Each write therefore marks its rows and records the mark in
    ``<path>/_marks``; :func:`read_day` takes only the rows of the latest write.
    """
    mark = uuid.uuid4().hex
    overwrite_partitions(df.withColumn("mark", F.lit(mark)), path, ["as_of"])
    marks = df.sparkSession.range(1).select(F.lit(mark).alias("mark"), F.lit(day).alias("as_of"))
    overwrite_partitions(marks, f"{path.rstrip('/')}/_marks", ["as_of"])


def read_day(spark: SparkSession, path: str, schema: str, day: dt.date) -> DataFrame:
    """The rows that the latest :func:`replace_day` stored for ``day``."""
    marks = spark.read.schema("mark STRING, as_of DATE").parquet(f"{path.rstrip('/')}/_marks")
    rows = spark.read.schema(f"mark STRING, {schema}").parquet(path)
    latest = marks.where(F.col("as_of") == F.lit(day)).select("mark")
    return rows.where(F.col("as_of") == F.lit(day)).join(latest, "mark", "left_semi").drop("mark")


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path`` read with ``schema``, or None if nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def run_folder(path: str) -> str:
    """A new folder under ``path`` for one run's export: ``run=<UTC time>-<random>``.

    Exports go to a folder of their own, so a run never removes an earlier
    export or anything else that already lives under ``path``.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{path.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def partitions_touched(rows: DataFrame, partition_col: str) -> list:
    """The distinct partition values of ``rows``, collected to the driver.

    Partition values are months, buckets or dates, so the list is bounded by
    the calendar or the bucket count, not by the data.  Filtering a stored
    table with ``isin`` on this list prunes its partitions at planning time,
    whatever the size estimates say.
    """
    return [r[0] for r in rows.select(partition_col).distinct().collect()]


def unstored(
    new_rows: DataFrame,
    path: str,
    schema: str,
    partition_col: str,
    key_cols: list[str],
    touched: list | None = None,
) -> DataFrame:
    """The rows of ``new_rows`` whose key the table at ``path`` lacks, one per key.

    ``touched`` lists the partition values of ``new_rows`` when the caller
    already knows them (saving a pass over the new rows).  A key always falls in
    one partition, so only the key columns of the partitions the new rows touch
    are read back (pruned at planning by their listed values).  Key columns must
    not be NULL; use :func:`row_key` for whole-row keys over nullable columns.
    """
    # Copies share their partition, so de-duplicating on (partition, key) is
    # the same as on the key, and leaves the rows hashed the way the
    # anti-join below needs them: one shuffle of the new rows, not two.
    fresh = new_rows.dropDuplicates([partition_col, *key_cols])
    existing = read_if_exists(new_rows.sparkSession, path, schema)
    if existing is None:
        return fresh
    if touched is None:
        touched = partitions_touched(new_rows, partition_col)
    stored = existing.where(F.col(partition_col).isin(touched)).select(partition_col, *key_cols)
    return fresh.join(stored, [partition_col, *key_cols], "left_anti")


def append_new(
    new_rows: DataFrame,
    path: str,
    schema: str,
    partition_col: str,
    key_cols: list[str],
    touched: list | None = None,
) -> None:
    """Append the rows of ``new_rows`` whose key the table at ``path`` lacks (see :func:`unstored`).

    Appends are staged and committed by the job, so replaying the same rows
    after a stop, or rerunning a whole load, adds nothing twice.
    """
    append(unstored(new_rows, path, schema, partition_col, key_cols, touched), path, partition_col)


def append(rows: DataFrame, path: str, partition_col: str) -> None:
    """Add rows to the partitions of ``path``."""
    (
        rows.write.mode("append")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(partition_col)
        .parquet(path)
    )


def row_key(columns: list[str]) -> Column:
    """A NULL-safe digest of whole rows, for de-duplicating exact repeats."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def output_root(spark: SparkSession, source_root: str) -> str:
    """Folder for the job tables built from the extracts under ``source_root``.

    Job tables live under the session's warehouse folder (shared storage on a
    cluster), in a sub-folder per source folder so that tables built from
    different extracts never mix.
    """
    base = spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1(os.path.abspath(source_root).encode("utf-8")).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(source_root)) or "book"
    return os.path.join(base, "loanbook", f"{name}-{tag}")
