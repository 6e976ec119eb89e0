"""Streams: exactly-once ingest across stops and restarts, episode openings, failed-logon windows."""

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from loanbook.operators import check_sql
from loanbook.plans import ingest
from loanbook.streaming import feeds

from table_checks import assert_same_rows, duck

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_con():
    return duck(ODD)


def arrival_files(table: str, order_col: str, n: int) -> list:
    """The odd table cut into ``n`` slices in ``order_col`` order (each a pyarrow table)."""
    t = pq.read_table(os.path.join(ODD, f"{table}.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[(order_col, "ascending")]))
    step = -(-t.num_rows // n)
    return [t.slice(i * step, step) for i in range(n)]


def drop_files(folder: str, slices, start: int) -> None:
    for i, s in enumerate(slices, start=start):
        pq.write_table(s, os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize(
    "spec,order_col",
    [(ingest.BALANCE_MOVES, "loaded_at"), (ingest.LOAN_EVENTS, "loaded_at")],
    ids=["balance_moves", "loan_events"],
)
def test_stream_ingest_resumes_after_stop_and_equals_batch(spark, odd_con, spec, order_col):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    slices = arrival_files(spec.table, order_col, 4)
    clean, quarantine, ckpt = f"{work}/clean", f"{work}/q", f"{work}/ckpt"
    drop_files(src, slices[:2], 0)
    run(feeds.ingest_stream(spark, spec, src, clean, quarantine, ckpt, files_per_trigger=1))
    # Stopped; more files arrive, including copies of rows already loaded.
    drop_files(src, slices[2:] + slices[:1], 2)
    run(feeds.ingest_stream(spark, spec, src, clean, quarantine, ckpt, files_per_trigger=1))
    out = spark.read.schema(spec.clean_schema).parquet(clean)
    assert_same_rows(out, odd_con, check_sql(f"ingest_{spec.table}"))
    # A restart with nothing new changes nothing.
    run(feeds.ingest_stream(spark, spec, src, clean, quarantine, ckpt))
    assert_same_rows(spark.read.schema(spec.clean_schema).parquet(clean), odd_con, check_sql(f"ingest_{spec.table}"))


def test_overdue_openings_stream_matches_sql_across_restarts(spark, odd_con):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    slices = arrival_files("overdue_history", "state_date", 3)
    drop_files(src, slices[:1], 0)
    run(feeds.overdue_openings_stream(spark, src, f"{work}/out", f"{work}/ckpt", files_per_trigger=1))
    drop_files(src, slices[1:] + slices[:1], 1)
    run(feeds.overdue_openings_stream(spark, src, f"{work}/out", f"{work}/ckpt", files_per_trigger=1))
    got = feeds.read_overdue_openings(spark, f"{work}/out")
    assert_same_rows(got, odd_con, check_sql("stream_overdue_openings"))


FAILED_SQL = """
SELECT username, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
       count(*) AS n_failed, count(DISTINCT host) AS n_hosts
FROM logons
WHERE action = 'LOGON' AND returncode <> 0 AND username IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= {t}
"""


@pytest.mark.parametrize("threshold", [1, 2])
def test_failed_logon_windows_count_out_of_order_rows(spark, odd_con, threshold):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    slices = arrival_files("logons", "entry_id", 4)
    # Files arrive newest first, so every later file is out of order.
    drop_files(src, list(reversed(slices)), 0)
    run(
        feeds.failed_logon_stream(
            spark, src, f"{work}/out", f"{work}/ckpt", files_per_trigger=1
        )
    )
    got = feeds.read_failed_logon_bursts(spark, f"{work}/out", threshold)
    assert_same_rows(got, odd_con, FAILED_SQL.format(t=threshold))


def test_failed_logon_windows_align_to_the_hour(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    # Made-up failed logons: three at 10:09:59, two at 10:10:00 for one user.
    base = dt.datetime(2016, 5, 1, 10, 9, 59)
    later = dt.datetime(2016, 5, 1, 10, 10, 0)
    rows = [(i, base, "LOGON", "u1", "os", f"h{i % 2}", "t", 1017) for i in range(3)]
    rows += [(10 + i, later, "LOGON", "u1", "os", None, "t", 1017) for i in range(2)]
    names = ["entry_id", "ts", "action", "username", "os_user", "host", "terminal", "returncode"]
    schema = pq.read_schema(os.path.join(ODD, "logons.parquet"))
    table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)
    pq.write_table(table, os.path.join(src, "part-000.parquet"))
    run(feeds.failed_logon_stream(spark, src, f"{work}/out", f"{work}/ckpt"))
    got = sorted(tuple(r) for r in feeds.read_failed_logon_bursts(spark, f"{work}/out", 2).collect())
    assert got == [
        ("u1", dt.datetime(2016, 5, 1, 10, 0), 3, 2),
        ("u1", dt.datetime(2016, 5, 1, 10, 10), 2, 0),
    ]
