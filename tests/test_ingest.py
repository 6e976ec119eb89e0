"""Ingest jobs: validation, quarantine, de-duplication, idempotent reruns and restarts."""

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanbook.operators import check_sql
from loanbook.plans import ingest
from loanbook.sources.tables import LoanBook, SCHEMAS

from table_checks import assert_same_rows, duck, sf_dir

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_con():
    return duck(ODD)


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="ingest-")


@pytest.mark.parametrize(
    "spec", [ingest.BALANCE_MOVES, ingest.LOAN_EVENTS, ingest.POSTINGS], ids=lambda s: s.table
)
def test_ingest_odd_tables_match_sql_and_rerun_changes_nothing(spark, odd_con, spec):
    raw = getattr(LoanBook(spark, ODD), spec.table)
    out = fresh_dir()
    clean = ingest.ingest(raw, spec, f"{out}/clean", f"{out}/quarantine")
    assert_same_rows(clean, odd_con, check_sql(f"ingest_{spec.table}"))
    n_quarantined = ingest.quarantine(spark, f"{out}/quarantine", spec).count()
    again = ingest.ingest(raw, spec, f"{out}/clean", f"{out}/quarantine")
    assert_same_rows(again, odd_con, check_sql(f"ingest_{spec.table}"))
    assert ingest.quarantine(spark, f"{out}/quarantine", spec).count() == n_quarantined


def test_ingest_restart_after_partial_load_gives_the_same_table(spark, odd_con):
    raw = LoanBook(spark, ODD).balance_moves
    out = fresh_dir()
    spec = ingest.BALANCE_MOVES
    # A stop part way: only the rows loaded before some instant made it in.
    cut = raw.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    ingest.load(raw.where(F.col("loaded_at") < F.lit(cut)), spec, f"{out}/clean", f"{out}/quarantine")
    clean = ingest.ingest(raw, spec, f"{out}/clean", f"{out}/quarantine")
    assert_same_rows(clean, odd_con, check_sql("ingest_balance_moves"))


def test_quarantine_reasons_for_invalid_movements(spark):
    # Made-up movements, one per rule, plus a valid one delivered twice.
    day = dt.date(2015, 3, 10)
    loaded = dt.datetime(2015, 3, 12, 9, 0)
    amt = decimal.Decimal("10.00")
    rows = [
        (1, 7, 1, 1, day, amt, loaded),
        (1, 7, 1, 1, day, amt, loaded),
        (None, 7, 1, 1, day, amt, loaded),
        (3, None, 1, 1, day, amt, loaded),
        (4, 7, 1, None, day, amt, loaded),
        (5, 7, 1, 1, None, amt, loaded),
        (6, 7, 1, 1, day, None, loaded),
        (7, 7, 1, 1, dt.date(2015, 3, 13), amt, loaded),
        (8, 7, 1, 999, day, amt, loaded),
        (9, 7, 1, 5, day, decimal.Decimal("0.00"), loaded),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["balance_moves"])
    out = fresh_dir()
    clean = ingest.ingest(raw, ingest.BALANCE_MOVES, f"{out}/c", f"{out}/q")
    assert sorted(r.move_id for r in clean.collect()) == [1, 9]
    assert clean.where("move_id = 1").first().move_month == dt.date(2015, 3, 1)
    reasons = {r.reason for r in ingest.quarantine(spark, f"{out}/q", ingest.BALANCE_MOVES).collect()}
    assert reasons == {
        "missing move_id", "missing agr_id", "missing balance_type", "missing move_date",
        "missing amount", "dated after loading", "unknown balance type",
    }


def test_postings_need_twenty_digit_accounts_and_positive_amounts(spark):
    # Made-up postings: valid, short account, letters in account, zero amount, half key.
    acc = "40817810000000000001"
    day = dt.date(2016, 1, 5)
    rows = [
        (1, 1, day, acc, acc, "RUR", None, decimal.Decimal("5.00"), " p ", None, None),
        (2, 1, day, acc[:19], acc, "RUR", None, decimal.Decimal("5.00"), "p", None, None),
        (3, 1, day, acc, acc[:19] + "X", "RUR", None, decimal.Decimal("5.00"), "p", None, None),
        (4, 1, day, acc, acc, "RUR", None, decimal.Decimal("0.00"), "p", None, None),
        (5, None, day, acc, acc, "RUR", None, decimal.Decimal("5.00"), "p", None, None),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["postings"])
    out = fresh_dir()
    clean = ingest.ingest(raw, ingest.POSTINGS, f"{out}/c", f"{out}/q")
    got = clean.collect()
    assert [(r.trn_id, r.purpose) for r in got] == [(1, " p ")]
    q = ingest.quarantine(spark, f"{out}/q", ingest.POSTINGS)
    assert {(r.trn_id, r.reason) for r in q.collect()} == {
        (2, "bad debit account"), (3, "bad credit account"), (4, "amount not positive"), (5, "missing trn_sub"),
    }


def test_events_with_half_a_posting_link_are_quarantined(spark):
    # Made-up events: full link, no link, trn_id only, trn_sub only, negative amount.
    day = dt.date(2014, 6, 1)
    ts = dt.datetime(2014, 6, 2)
    a = decimal.Decimal("1.00")
    rows = [
        (1, 9, 794, None, day, a, 100, 1, ts),
        (2, 9, 794, 701, day, a, None, None, ts),
        (3, 9, 794, 701, day, a, 100, None, ts),
        (4, 9, 794, 701, day, a, None, 2, ts),
        (5, 9, 795, 705, day, decimal.Decimal("-3.00"), None, None, ts),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["loan_events"])
    out = fresh_dir()
    clean = ingest.ingest(raw, ingest.LOAN_EVENTS, f"{out}/c", f"{out}/q")
    assert sorted(r.event_id for r in clean.collect()) == [1, 2, 5]


def test_account_balances_keep_greatest_closing_and_quarantine_conflicts(spark, odd_con):
    raw = LoanBook(spark, ODD).account_balances
    out = fresh_dir()
    hist = ingest.ingest_account_balances(raw, f"{out}/h", f"{out}/q")
    assert_same_rows(hist, odd_con, check_sql("ingest_account_balances"))
    again = ingest.ingest_account_balances(raw, f"{out}/h", f"{out}/q")
    assert_same_rows(again, odd_con, check_sql("ingest_account_balances"))
    q = spark.read.schema(ingest.ACCOUNT_QUARANTINE_SCHEMA).parquet(f"{out}/q")
    conflicts = q.where("reason = 'conflict'").count()
    want = odd_con.execute(
        "SELECT count(*) - count(DISTINCT (account, currency, balance_date)) FROM "
        "(SELECT DISTINCT * FROM account_balances WHERE account IS NOT NULL AND currency IS NOT NULL "
        "AND balance_date IS NOT NULL AND closing IS NOT NULL)"
    ).fetchone()[0]
    assert conflicts == want


def test_cyrillic_status_codes_survive_ingest(spark):
    # Made-up balance rows with Cyrillic status letters that look Latin.
    rows = [
        ("40817810000000000001", "RUR", dt.date(2015, 1, 1), decimal.Decimal("1.00"), None, 1, "О", False),
        ("40817810000000000002", "RUR", dt.date(2015, 1, 1), decimal.Decimal("1.00"), None, 1, "З", True),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["account_balances"])
    out = fresh_dir()
    hist = ingest.ingest_account_balances(raw, f"{out}/h", f"{out}/q")
    assert sorted(r.status for r in hist.collect()) == ["З", "О"]


def test_upsert_newest_change_wins_and_equal_times_keep_the_stored_row(spark):
    book = LoanBook(spark, sf_dir("sf0.001"))
    agreements = book.agreements
    out = fresh_dir()
    first = ingest.upsert_agreements([agreements], f"{out}/agr")
    n = agreements.count()
    assert first.count() == n
    # A later extract: one agreement changed later, one re-sent with the same time but another number.
    row_late = agreements.orderBy("agr_id").limit(1)
    later = row_late.withColumns(
        {"status": F.lit(3), "updated_at": F.col("updated_at") + F.expr("INTERVAL 1 DAY"), "agr_no": F.lit(" ab-1 ")}
    )
    row_same = agreements.orderBy(F.col("agr_id").desc()).limit(1)
    same_time = row_same.withColumn("agr_no", F.lit("changed"))
    merged = ingest.upsert_agreements([later.unionByName(same_time)], f"{out}/agr")
    merged_rows = sorted(merged.collect())
    assert len(merged_rows) == n
    late_id = row_late.first().agr_id
    got = merged.where(F.col("agr_id") == late_id).first()
    assert (got.status, got.agr_no, got.agr_no_norm) == (3, " ab-1 ", "AB-1")
    same_id = row_same.first().agr_id
    assert merged.where(F.col("agr_id") == same_id).first().agr_no == row_same.first().agr_no
    again = ingest.upsert_agreements([later.unionByName(same_time)], f"{out}/agr")
    assert sorted(again.collect()) == merged_rows


def test_upsert_normalises_numbers_and_codes(spark):
    book = LoanBook(spark, ODD)
    out = fresh_dir()
    cur = ingest.upsert_agreements([book.agreements], f"{out}/agr")
    assert cur.where(F.col("index_code") == "").count() == 0
    bad = cur.where(F.col("agr_no_norm") != F.upper(F.trim("agr_no"))).count()
    assert bad == 0
