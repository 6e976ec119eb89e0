"""The month-end history under loads in any order, with late and repeated movements."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from loanbook.operators.ledger import loan_balances_asof
from loanbook.plans import month_ends
from loanbook.sources.tables import LoanBook

from table_checks import sf_dir

SCHEMA = "move_id BIGINT, agr_id BIGINT, part INT, balance_type INT, move_date DATE, amount DECIMAL(22,2), loaded_at TIMESTAMP"


def built_anew(rows):
    """Every pair's balance at each month end, from all rows at once."""
    unique = {r[0]: r for r in rows}.values()
    months = sorted({(r[4].year, r[4].month) for r in unique})
    out = {}
    for pair in {(r[1], r[3]) for r in unique}:
        mine = [(r[4].year * 12 + r[4].month - 1, r[5]) for r in unique if (r[1], r[3]) == pair]
        for m in range(min(m for m, _ in mine), months[-1][0] * 12 + months[-1][1]):
            end = dt.date(m // 12 + m % 12 // 11, (m + 1) % 12 + 1, 1) - dt.timedelta(days=1)
            out[(*pair, end)] = sum(a for k, a in mine if k <= m)
    return out


def stored(df):
    rows = df.collect()
    found = {(r.agr_id, r.balance_type, r.month_end): r.balance for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_loads_equals_a_table_built_anew(spark, tmp_path, seed):
    chance = random.Random(seed)
    start = dt.date(2014, 11, 20)
    rows = [
        (i, chance.randrange(4), 1, chance.choice([1, 5]), start + dt.timedelta(days=chance.randrange(300)), decimal.Decimal(chance.randrange(-900, 900)) / 100, None)
        for i in range(60)
    ]
    loads, taken = [rows[:25], rows[20:40], rows[:25], rows[40:]], []
    loads[1].sort(key=lambda r: r[4])
    for load in loads:
        taken += load
        got = month_ends.load_month_ends(spark.createDataFrame(load + load[:3], SCHEMA), str(tmp_path))
        assert stored(got) == built_anew(taken)


def test_a_stopped_load_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    day = dt.date(2015, 1, 10)
    rows = [(i, 1, 1, 1, day + dt.timedelta(days=31 * i), decimal.Decimal(10), None) for i in range(4)]
    load = lambda some: month_ends.load_month_ends(spark.createDataFrame(some, SCHEMA), str(tmp_path))
    load(rows[1:3])
    with monkeypatch.context() as m:
        m.setattr(month_ends, "overwrite_partitions", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load(rows[:1])
    assert stored(load(rows[3:])) == built_anew(rows)


def test_a_late_movement_leaves_earlier_months_unwritten(spark, tmp_path):
    days = [dt.date(2015, m, 5) for m in range(1, 7)]
    rows = [(i, 1, 1, 1, d, decimal.Decimal(1), None) for i, d in enumerate(days)]
    load = lambda some: month_ends.load_month_ends(spark.createDataFrame(some, SCHEMA), str(tmp_path))
    files = lambda: {p.parent.name: p.name for p in (tmp_path / "balances").glob("month_end=*/*.parquet")}
    load(rows)
    before = files()
    load([(99, 1, 1, 1, dt.date(2015, 4, 30), decimal.Decimal(7), None)])
    changed = {month for month, name in files().items() if before[month] != name}
    assert changed == {"month_end=2015-04-30", "month_end=2015-05-31", "month_end=2015-06-30"}


def test_month_ends_equal_the_ledger(spark, tmp_path):
    moves = LoanBook(spark, sf_dir("sf0.01")).balance_moves
    early = F.col("loaded_at") < F.lit("2016-03-10").cast("timestamp")
    month_ends.load_month_ends(moves.where(early), str(tmp_path))
    last = dt.date(2017, 2, 28)
    got = month_ends.load_month_ends(moves.where(~early), str(tmp_path), last)
    assert got.agg(F.max("month_end")).first()[0] == last
    for day in (dt.date(2014, 2, 28), dt.date(2016, 2, 29), last):
        want = {(r.agr_id, r.balance_type): r.balance for r in loan_balances_asof(moves, day).collect()}
        assert {(r.agr_id, r.balance_type): r.balance for r in got.where(F.col("month_end") == F.lit(day)).collect()} == want
