"""Interest by stretches, credit lines, lineage, workdays and positions, on small made-up rows."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from loanbook.functions.common import prorated
from loanbook.functions.fx import workday
from loanbook.functions.running import numbered
from loanbook.operators import accounts, accruals, delinquency, fees, portfolio
from loanbook.sources.tables import SCHEMAS

D = decimal.Decimal


def table(spark, name, rows):
    """Rows of ``name`` given as dicts, with NULL elsewhere."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)


def move(i, agr, day, amount, kind=1, part=1):
    return {"move_id": i, "agr_id": agr, "part": part, "balance_type": kind, "move_date": day, "amount": D(amount)}


def test_a_month_of_constant_principal_and_rate(spark):
    moves = table(spark, "balance_moves", [move(1, 1, dt.date(2015, 3, 31), 36500)] * 2)
    terms = table(spark, "terms", [{"agr_id": 1, "term": "BASE", "term_date": dt.date(2014, 1, 1), "pct": D(10)}])
    got = accruals.interest_accrual_by_month(moves, terms, dt.date(2015, 4, 1), dt.date(2015, 4, 1)).collect()
    assert [tuple(r) for r in got] == [(1, dt.date(2015, 4, 1), 30, D("300.00"))]


def test_interest_equals_a_count_day_by_day(spark):
    chance = random.Random(5)
    start = dt.date(2015, 10, 1)
    any_day = lambda: start + dt.timedelta(days=chance.randrange(-30, 250))
    moves = [move(i, i % 3, any_day(), chance.randrange(-400, 900), chance.choice([1, 701, 5])) for i in range(60)]
    terms = [
        {"agr_id": i % 3, "term": chance.choice(["BASE", "FLOAT", "INTD", "RISK"]), "term_date": any_day(), "pct": chance.choice([None, D(-3), D("7.123456"), D(12)])}
        for i in range(50)
    ]
    want = {}
    for agr in range(3):
        for n in range(213):  # October 2015 to April 2016, over a leap year's February
            day = start + dt.timedelta(days=n)
            principal = sum(m["amount"] for m in moves if m["agr_id"] == agr and m["balance_type"] != 5 and m["move_date"] < day)
            rate = 0
            for name in ("BASE", "FLOAT", "INTD"):
                past = [t for t in terms if t["agr_id"] == agr and t["term"] == name and t["term_date"] <= day]
                latest = max((t["term_date"] for t in past), default=None)
                rate += max((t["pct"] for t in past if t["term_date"] == latest and t["pct"] is not None), default=0)
            if principal > 0 and rate > 0:
                days, due = want.get((agr, day.replace(day=1)), (0, 0))
                want[agr, day.replace(day=1)] = days + 1, due + principal * rate / 100 / (366 if day.year == 2016 else 365)
    got = accruals.interest_accrual_by_month(table(spark, "balance_moves", moves), table(spark, "terms", terms), start, dt.date(2016, 4, 30))
    rounded = {k: (n, due.quantize(D("0.01"), decimal.ROUND_HALF_UP)) for k, (n, due) in want.items()}
    assert {(r.agr_id, r.month): (r.days, r.interest) for r in got.collect()} == rounded


def test_lines_are_undrawn_by_tranche(spark):
    day = dt.date(2016, 1, 1)
    agreements = table(spark, "agreements", [{"agr_id": i, "is_line": i != 4, "line_type": t} for i, t in enumerate([2, 1, 5, None, 2, 0])])
    limits = table(spark, "tranche_limits", [{"agr_id": i, "part": p, "amount": a} for i in range(5) for p, a in ((1, D(1000)), (2, D(500)), (3, None))] * 2)
    moves = [m for i in range(5) for m in (move(10 * i, i, day, 300), move(10 * i + 1, i, day, -100), move(10 * i + 2, i, day, 50, part=3))]
    got = portfolio.tranche_remainder(agreements, limits, table(spark, "balance_moves", moves), day).collect()
    assert {r.agr_id: r.remainder for r in got} == {0: 800, 1: 700, 2: None, 3: 800, 5: None}


def test_a_long_chain_of_parents_takes_few_joins(spark, monkeypatch):
    stored, rounds = delinquency.materialize, []
    monkeypatch.setattr(delinquency, "materialize", lambda df: rounds.append(1) or stored(df))
    chain = table(spark, "agreements", [{"agr_id": i, "parent_id": i - 1} for i in range(1, 201)])
    got = delinquency.agreement_lineage(chain).collect()
    assert len(rounds) <= 9
    assert {(r.agr_id, r.ancestor_id, r.depth) for r in got} == {(i, i - d, d) for i in range(1, 201) for d in range(i + 1)}
    assert len(got) == sum(i + 1 for i in range(1, 201))
    ring = table(spark, "agreements", [{"agr_id": i, "parent_id": i % 7 + 1} for i in range(1, 8)] + [{"agr_id": 9, "parent_id": 3}])
    with pytest.raises(ValueError, match="cycle"):
        delinquency.agreement_lineage(ring)


def test_workdays_shift_over_weekends_and_gaps(spark):
    days = [dt.date(2016, 3, d) for d in (3, 4, 9, 10)]  # a long weekend lies between
    fx = table(spark, "fx_rates", [{"currency": c, "rate_date": d, "rate": D(d.day)} for d in days for c in ("USD", "EUR")])
    shifted = lambda day, by: spark.range(1).select(F.to_date(workday(fx, day, by))).first()[0].day
    assert [shifted("2016-03-09", -1), shifted("2016-03-07", -1), shifted("2016-03-07", 0), shifted("2016-03-05", 2), shifted("2016-03-10", -3)] == [4, 4, 7, 10, 3]
    with pytest.raises(ValueError, match="fewer than 2 workdays"):
        workday(fx, "2016-03-09", 2)
    agreements = table(spark, "agreements", [{"agr_id": 1, "currency": "USD"}])
    moves = table(spark, "balance_moves", [move(1, 1, days[0], 10)])
    roubles = [accounts.balances_in_roubles(agreements, moves, fx, days[2], "EUR", by).first().principal_rub for by in (0, -1)]
    assert roubles == [90, 40]


def test_fixed_fees_load_the_rate_by_instalment(spark):
    fee = {"fee_id": 7, "base_code": 1, "mode": 1, "period_code": 1, "amount": D(50), "currency": "RUR"}
    schema = spark.createDataFrame([], SCHEMAS["agreements"]).schema["fees"].dataType.elementType
    agreement = {"agr_id": 1, "currency": "RUR", "sign_date": dt.date(2015, 1, 1), "end_date": dt.date(2017, 1, 1), "fees": [tuple(fee.get(n) for n in schema.names)]}
    dues = table(spark, "dues", [{"due_id": i, "agr_id": 1, "item": "FEE", "fee_id": 7} for i in range(24)])
    moves = table(spark, "balance_moves", [move(1, 1, dt.date(2015, 1, 1), 100_000)])
    fx, terms = table(spark, "fx_rates", []), table(spark, "terms", [])
    agreements = table(spark, "agreements", [agreement, {"agr_id": 2, "currency": "RUR"}])
    got = fees.fixed_fee_loading(agreements, terms, dues, moves, fx, dt.date(2016, 1, 1)).collect()
    assert {r.agr_id: round(r.fixed_fee_loading, 9) for r in got} == {1: 0.6, 2: 0}


def test_money_is_shared_and_reduced_with_one_rounding(spark):
    rows = [(D("0.03"), D("1.00"), D("6.00")), (D("0.03"), D("0.99"), D("6.00")), (D("-0.03"), D("1.00"), D("6.00")), (D("800"), D("210"), D("1000"))]
    got = spark.createDataFrame(rows, "a decimal(22,2), p decimal(22,2), w decimal(22,2)").select(prorated(F.col("a"), F.col("p"), F.col("w"))).collect()
    assert [r[0] for r in got] == [D("0.01"), D("0.00"), D("-0.01"), D("168.00")]

    # A purchased loan at a premium of 10 %: 0.03 at 0.916666 is worth 0.02499998.
    day = dt.date(2016, 1, 1)
    link = spark.createDataFrame([], SCHEMAS["agreements"]).schema["links"].dataType.elementType
    account = tuple({"account": "1" * 20, "currency": "USD", "role": 6}.get(n) for n in link.names)
    agreements = table(spark, "agreements", [{"agr_id": 1, "currency": "USD", "is_cession": True, "discount_type": 2, "links": [account]}])
    balances = table(spark, "account_balances", [{"account": "1" * 20, "currency": "USD", "balance_date": day, "closing": D("0.03")}])
    fx = table(spark, "fx_rates", [{"currency": "USD", "rate_date": day, "rate": D("0.916666")}])
    terms = table(spark, "terms", [{"agr_id": 1, "term": "DISCRATE", "part": 0, "term_date": day, "int_value": 2, "pct": D(10)}])
    assert accounts.interest_on_accounts(agreements, balances, fx, terms, day).first().interest == D("0.02")


def test_positions_match_a_full_sort(spark):
    chance = random.Random(4)
    rows = [(i, chance.choice([None, 1, 2, 3])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, size int").repartition(9)
    got = numbered(df, [F.desc_nulls_last("size"), F.asc("id")]).collect()
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r.id, r.size) for r in sorted(got, key=lambda r: r.position)] == order
    assert sorted(r.position for r in got) == [*range(1, 3001)]
    assert numbered(df.limit(0), [F.asc("id")]).collect() == []
