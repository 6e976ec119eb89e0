"""Ingest jobs: raw extract files into clean, de-duplicated, month-partitioned tables.

Each job reads the raw files with the declared schema, tags every row with
the first rule it breaks, sends tagged rows to a quarantine table with that
reason, keeps one row per key of the rest, and merges them into the clean
table partitioned by month.  Redelivered copies of a row share its key and
its date, hence its month partition, so de-duplication only has to look at
the months a load touches.  Reruns on the same files and restarts after a
stop produce the same table (see :mod:`loanbook.sources.sinks`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.common import materialize, stored_day
from loanbook.sources.sinks import append_new, overwrite_partitions, partitions_touched, read_if_exists, row_key
from loanbook.sources.tables import SCHEMAS

# Balance types the ledger may carry: principal, overdue principal, interest
# and the purchased-loan buckets.
VALID_BALANCE_TYPES = (
    1, 5, 6, 10, 101, 106, 701, 705, 711, 715, 735, 755, 771, 772, 775, 781, 785,
)

QUARANTINE_REASON = "reason"
ROW_KEY = "row_key"


def _missing(*cols: str) -> list[tuple[str, Callable[[], Column]]]:
    return [(f"missing {c}", lambda c=c: F.col(c).isNull()) for c in cols]


def _account_ok(col: str) -> Column:
    return F.col(col).rlike(r"\A[0-9]{20}\z")


@dataclass(frozen=True)
class IngestSpec:
    """How one raw table is validated, keyed and partitioned."""

    table: str
    keys: tuple[str, ...]
    date_col: str
    month_col: str
    rules: tuple[tuple[str, Callable[[], Column]], ...]

    @property
    def clean_schema(self) -> str:
        return f"{SCHEMAS[self.table]}, {self.month_col} DATE"

    @property
    def quarantine_schema(self) -> str:
        return f"{SCHEMAS[self.table]}, {QUARANTINE_REASON} STRING, {ROW_KEY} STRING"


BALANCE_MOVES = IngestSpec(
    table="balance_moves",
    keys=("move_id",),
    date_col="move_date",
    month_col="move_month",
    rules=tuple(
        _missing("move_id", "agr_id", "balance_type", "move_date", "amount")
        + [
            ("dated after loading", lambda: F.col("move_date") > stored_day(F.col("loaded_at"))),
            ("unknown balance type", lambda: ~F.col("balance_type").isin(list(VALID_BALANCE_TYPES))),
        ]
    ),
)

LOAN_EVENTS = IngestSpec(
    table="loan_events",
    keys=("event_id",),
    date_col="event_date",
    month_col="event_month",
    rules=tuple(
        _missing("event_id", "agr_id", "event_type", "event_date", "amount")
        + [
            (
                "half posting link",
                lambda: F.col("trn_id").isNull() != F.col("trn_sub").isNull(),
            ),
        ]
    ),
)

POSTINGS = IngestSpec(
    table="postings",
    keys=("trn_id", "trn_sub"),
    date_col="trn_date",
    month_col="trn_month",
    rules=tuple(
        _missing("trn_id", "trn_sub", "trn_date", "debit_account", "credit_account", "currency", "amount")
        + [
            ("amount not positive", lambda: F.col("amount") <= 0),
            ("bad debit account", lambda: ~_account_ok("debit_account")),
            ("bad credit account", lambda: ~_account_ok("credit_account")),
        ]
    ),
)


def reason_column(rules: Sequence[tuple[str, Callable[[], Column]]]) -> Column:
    """The first broken rule's reason, NULL for a valid row.

    A rule whose test is NULL (it reads a NULL column) does not fire.
    """
    return F.coalesce(*[F.when(test(), F.lit(reason)) for reason, test in rules])


def split_valid(raw: DataFrame, spec: IngestSpec) -> tuple[DataFrame, DataFrame]:
    """``(valid rows with the month column, invalid rows with their reason)``."""
    cols = raw.columns
    tagged = raw.select(*cols, reason_column(spec.rules).alias(QUARANTINE_REASON))
    valid = tagged.where(F.col(QUARANTINE_REASON).isNull()).select(
        *cols, F.trunc(spec.date_col, "MM").alias(spec.month_col)
    )
    invalid = tagged.where(F.col(QUARANTINE_REASON).isNotNull())
    return valid, invalid


def load(raw: DataFrame, spec: IngestSpec, clean_path: str, quarantine_path: str) -> None:
    """Add ``raw`` rows to the clean and quarantine tables.

    Valid rows whose key is not stored yet are appended to ``clean_path``
    (partitioned by month); invalid rows not quarantined yet are appended to
    ``quarantine_path`` (partitioned by reason, exact repeats once).  Loading
    the same rows again adds nothing, so batch reruns and replayed stream
    batches are harmless.
    """
    valid, invalid = split_valid(raw, spec)
    # One pass over the new rows lists both the months valid rows fall in and
    # the reasons invalid rows carry; the two appends prune the stored tables by them.
    tagged = raw.select(
        reason_column(spec.rules).alias(QUARANTINE_REASON), F.trunc(spec.date_col, "MM").alias("_month")
    )
    kinds = tagged.groupBy(QUARANTINE_REASON, "_month").count().collect()
    months = sorted({r["_month"] for r in kinds if r[QUARANTINE_REASON] is None})
    reasons = sorted({r[QUARANTINE_REASON] for r in kinds if r[QUARANTINE_REASON] is not None})
    append_new(valid, clean_path, spec.clean_schema, spec.month_col, list(spec.keys), touched=months)
    bad = invalid.withColumn(ROW_KEY, row_key(invalid.columns))
    append_new(bad, quarantine_path, spec.quarantine_schema, QUARANTINE_REASON, [ROW_KEY], touched=reasons)


def ingest(raw: DataFrame, spec: IngestSpec, clean_path: str, quarantine_path: str) -> DataFrame:
    """Run one ingest over ``raw`` rows; return the clean table as stored."""
    load(raw, spec, clean_path, quarantine_path)
    return raw.sparkSession.read.schema(spec.clean_schema).parquet(clean_path)


def quarantine(spark, quarantine_path: str, spec: IngestSpec) -> DataFrame:
    """The quarantined rows of a table with their reasons (empty if none so far)."""
    q = read_if_exists(spark, quarantine_path, spec.quarantine_schema)
    if q is None:
        return spark.createDataFrame([], spec.quarantine_schema)
    return q


# --- account balances -------------------------------------------------------

ACCOUNT_BALANCE_KEY = ["account", "currency", "balance_date"]
ACCOUNT_BALANCE_COLUMNS = [
    "account", "currency", "balance_date", "closing", "payment_position", "client_id", "status", "is_excluded",
]
ACCOUNT_HISTORY_SCHEMA = f"{SCHEMAS['account_balances']}, balance_month DATE"
ACCOUNT_QUARANTINE_SCHEMA = f"{SCHEMAS['account_balances']}, {QUARANTINE_REASON} STRING, {ROW_KEY} STRING"

ACCOUNT_BALANCE_RULES = tuple(_missing("account", "currency", "balance_date", "closing"))


def ingest_account_balances(raw: DataFrame, history_path: str, quarantine_path: str) -> DataFrame:
    """Account balance change rows into a history with one row per account, currency and date.

    Exact repeats count once.  Rows missing a key or the closing balance are
    quarantined.  Of different rows sharing a key the greatest closing is kept
    (the other columns break a tie, so the choice is deterministic) and the
    rest are quarantined as conflicts.  The history is partitioned by month
    of ``balance_date``; only the months a load touches are rewritten.
    """
    spark = raw.sparkSession
    rows = raw.select(*ACCOUNT_BALANCE_COLUMNS)
    tagged = rows.select("*", reason_column(ACCOUNT_BALANCE_RULES).alias(QUARANTINE_REASON))
    invalid = tagged.where(F.col(QUARANTINE_REASON).isNotNull())
    valid = tagged.where(F.col(QUARANTINE_REASON).isNull()).select(
        *ACCOUNT_BALANCE_COLUMNS, F.trunc("balance_date", "MM").alias("balance_month")
    )
    existing = read_if_exists(spark, history_path, ACCOUNT_HISTORY_SCHEMA)
    if existing is not None:
        touched = partitions_touched(valid, "balance_month")
        valid = existing.where(F.col("balance_month").isin(touched)).unionByName(valid)
    distinct_rows = valid.dropDuplicates()
    w = Window.partitionBy(*ACCOUNT_BALANCE_KEY).orderBy(
        F.col("closing").desc(),
        F.col("payment_position").desc_nulls_last(),
        F.col("client_id").desc_nulls_last(),
        F.col("status").desc_nulls_last(),
        F.col("is_excluded").desc_nulls_last(),
    )
    ranked = distinct_rows.withColumn("_rank", F.row_number().over(w))
    if existing is not None:
        ranked = materialize(ranked)
    kept = ranked.where(F.col("_rank") == 1).drop("_rank")
    conflicts = ranked.where(F.col("_rank") > 1).select(
        *ACCOUNT_BALANCE_COLUMNS, F.lit("conflict").alias(QUARANTINE_REASON)
    )
    overwrite_partitions(kept, history_path, ["balance_month"])
    bad = invalid.unionByName(conflicts)
    bad = bad.withColumn(ROW_KEY, row_key(bad.columns))
    append_new(bad, quarantine_path, ACCOUNT_QUARANTINE_SCHEMA, QUARANTINE_REASON, [ROW_KEY])
    return spark.read.schema(ACCOUNT_HISTORY_SCHEMA).parquet(history_path).select(*ACCOUNT_BALANCE_COLUMNS)


# --- agreements -------------------------------------------------------------

AGREEMENT_BUCKETS = 32
AGREEMENT_TABLE_SCHEMA = f"{SCHEMAS['agreements']}, agr_no_norm STRING, agr_bucket INT"
UPSERT_COLUMNS = [
    "agr_id", "agr_no", "agr_no_norm", "client_id", "branch_id", "parent_id", "status", "currency",
    "sign_date", "end_date", "close_date", "is_cession", "discount_type", "index_code", "updated_at",
]


def normalise_agreements(extract: DataFrame) -> DataFrame:
    """Add ``agr_no_norm`` (outer white space removed, upper-cased) and blank codes as NULL."""
    stripped = F.regexp_replace("agr_no", r"(?U)^\s+|\s+$", "")
    return extract.withColumns(
        {
            "agr_no_norm": F.upper(stripped),
            "index_code": F.nullif(F.col("index_code"), F.lit("")),
        }
    )


def upsert_agreements(extracts: Sequence[DataFrame], table_path: str) -> DataFrame:
    """Merge agreement extracts into the current-state table keyed by ``agr_id``.

    The row with the latest ``updated_at`` wins; on equal ``updated_at`` the
    row already stored wins, then the earlier extract.  The table is
    partitioned into ``AGREEMENT_BUCKETS`` buckets of ``agr_id``, and only the
    buckets the extracts touch are rewritten, so merging the same extract
    twice changes nothing and a stopped merge leaves the stored table whole.
    """
    spark = extracts[0].sparkSession
    names = extracts[0].columns
    bucket = F.pmod(F.col("agr_id"), F.lit(AGREEMENT_BUCKETS)).cast("int")
    incoming = None
    for rank, extract in enumerate(extracts, start=1):
        rows = normalise_agreements(extract.select(*names)).withColumns(
            {"agr_bucket": bucket, "_source": F.lit(rank)}
        )
        incoming = rows if incoming is None else incoming.unionByName(rows)
    existing = read_if_exists(spark, table_path, AGREEMENT_TABLE_SCHEMA)
    candidates = incoming
    if existing is not None:
        touched = partitions_touched(incoming, "agr_bucket")
        stored = existing.where(F.col("agr_bucket").isin(touched)).withColumn("_source", F.lit(0))
        candidates = stored.unionByName(incoming)
    # Two different rows of one extract with the same id and time are ordered
    # by status, then number, so a rerun always keeps the same one.
    w = Window.partitionBy("agr_id").orderBy(
        F.col("updated_at").desc_nulls_last(),
        F.col("_source"),
        F.col("status").desc_nulls_last(),
        F.col("agr_no").asc_nulls_last(),
    )
    current = candidates.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", "_source")
    if existing is not None:
        current = materialize(current)
    overwrite_partitions(current, table_path, ["agr_bucket"])
    return spark.read.schema(AGREEMENT_TABLE_SCHEMA).parquet(table_path).select(*UPSERT_COLUMNS)
