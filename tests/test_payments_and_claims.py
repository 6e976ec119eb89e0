"""Received payments, claims, revaluation and the credit bureau report, on small made-up rows."""

import datetime as dt
import decimal
import random

from loanbook.operators import accruals, credit_history, payments, revaluation
from loanbook.plans import jobs
from loanbook.sources.tables import SCHEMAS

D = decimal.Decimal


def table(spark, name, rows):
    """Rows of ``name`` given as dicts, with NULL elsewhere."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)


def move(i, agr, day, amount, kind, part=1):
    return {"move_id": i, "agr_id": agr, "part": part, "balance_type": kind, "move_date": day, "amount": D(amount)}


def received(spark, rows):
    schema = "payment_id long, received_date date, amount decimal(22,2), currency string, payer_tax_no string, purpose string"
    return spark.createDataFrame(rows, schema)


def test_payments_are_matched_by_number_then_by_payer(spark):
    numbers = {1: ("АК-1/15", 2, 10), 2: (" ак-1/15 ", 2, 20), 3: ("КМ-7", 3, 10), 4: ("КМ-8", 2, 30)}
    agreements = table(spark, "agreements", [{"agr_id": i, "agr_no": n, "status": s, "client_id": c} for i, (n, s, c) in numbers.items()])
    borrowers = table(spark, "borrowers", [{"client_id": c, "tax_no": f"T{c}"} for c in (10, 20, 30)])
    rows = [
        (1, "T10", "по договору №АК-1/15, спасибо"),  # two agreements, one of them the payer's
        (2, "T20", "ak-1/15".upper()),  # Latin letters
        (3, "T99", "АК-1/15"),  # two agreements, neither the payer's
        (4, "T10", "КМ-7"),  # named, but completed
        (5, "T30", "АК-1/150"),  # names none
        (6, None, None),
        (7, "T30", ""),
    ]
    got = payments.match_repayments(agreements, borrowers, received(spark, [(i, None, None, None, t, p) for i, t, p in rows])).collect()
    assert {r.payment_id: (r.agr_id, r.basis) for r in got} == {
        1: (1, "number"), 2: (2, "number"), 3: (None, "several"), 4: (None, "none"), 5: (4, "payer"), 6: (None, "none"), 7: (4, "payer")
    }
    assert len(got) == len(rows)


def test_words_of_payment_texts_are_not_sorted_to_find_numbers(spark):
    """Nearly all texts share a word, whose rows would all be sorted in a few tasks."""
    agreements, borrowers = table(spark, "agreements", [{"agr_id": 1}]), table(spark, "borrowers", [{"client_id": 1}])
    plan = payments.match_repayments(agreements, borrowers, received(spark, [(1, None, None, None, None, "Договор")]))
    joins = [line for line in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [number#" in line]
    assert joins and all("ShuffledHashJoin" in line and "BuildRight" in line for line in joins)


def test_matches_are_written_apart_from_what_needs_clarification(spark, tmp_path):
    matches = spark.createDataFrame([(1, 5, "number"), (2, None, "none"), (3, None, "several")], "payment_id long, agr_id long, basis string")
    assert jobs.write_matches(matches, str(tmp_path)).count() == 3
    (run,) = tmp_path.iterdir()
    assert [r.payment_id for r in spark.read.parquet(f"{run}/matched").collect()] == [1]
    assert {r.payment_id for r in spark.read.parquet(f"{run}/clarification").collect()} == {2, 3}


def test_payments_cover_the_oldest_dues_first(spark):
    day = dt.date(2016, 3, 1)
    agreements = table(spark, "agreements", [{"agr_id": i, "currency": "RUR"} for i in range(5)])
    due = lambda i, agr, when, total, **more: {"due_id": i, "agr_id": agr, "item": "INT", "row_type": "R", "due_date": when, "total": D(total), **more}
    dues = [due(1, 0, day, 100), due(2, 0, day, 50, item="FEE"), due(3, 0, day, 9, item="FEE", row_type="O"), due(4, 0, day, 9, paid=D(9))]
    chance = random.Random(3)
    dues += [due(i, chance.randrange(1, 4), day - dt.timedelta(chance.randrange(9)), chance.randrange(1, 60)) for i in range(10, 60)]
    paid = [(1, day, D(120), "RUR"), (2, day, D(50), "RUR"), (3, day, D(50), "USD"), (4, day + dt.timedelta(1), D(50), "RUR"), (5, day, D(0), "RUR"), (6, day, D(7), "RUR")]
    owner = {1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 4}
    for i in range(10, 50):
        paid.append((i, day - dt.timedelta(chance.randrange(9)), D(chance.randrange(1, 70)), "RUR"))
        owner[i] = chance.randrange(1, 4)

    want = {}
    served = [d for d in dues if d["due_id"] not in (3, 4)]
    for agr in range(5):
        queue = [[d["due_id"], d["total"]] for d in sorted(served, key=lambda d: (d["due_date"], d["item"] == "FEE", d["due_id"])) if d["agr_id"] == agr]
        for i, when, amount, currency in sorted(paid, key=lambda p: (p[1], p[0])):
            while owner[i] == agr and currency == "RUR" and when <= day and amount > 0:
                taken = min(amount, queue[0][1]) if queue else amount
                want[i, queue[0][0] if queue else None] = taken
                amount -= taken
                if queue:
                    queue[0][1] -= taken
                    queue = queue[queue[0][1] == 0 :]
    matches = spark.createDataFrame([*owner.items()], "payment_id long, agr_id long")
    money_in = received(spark, [(*p, None, None) for p in paid])
    got = payments.allocate_repayments(agreements, table(spark, "dues", dues), money_in, matches, day).collect()
    assert {(r.payment_id, r.due_id): r.amount for r in got} == want
    assert len(got) == len(want)
    assert [want[k] for k in ((1, 1), (1, 2), (2, 2), (2, None))] == [100, 20, 30, 20]


def test_rejected_list_rows_name_the_agreement_meant(spark):
    agreements = table(spark, "agreements", [{"agr_id": i, "agr_no": n, "client_id": c} for i, n, c in ((1, "А-1", 1), (2, "а-1", 2), (3, "Б-2", 1), (4, "В-3", 9))])
    borrowers = table(spark, "borrowers", [{"client_id": 1, "name": "Иванов  Иван"}, {"client_id": 2, "name": "Петров Пётр"}])  # made-up names
    rows = [(1, "А-1", "Иванов  Иван"), (2, "А-1", "ПЕТРОВ пётр "), (3, "А-1", "Сидоров"), (4, "б-2\t", None), (5, "Ж", "Иванов"), (6, None, None), (7, "В-3", "Иванов")]
    uploads = spark.createDataFrame([(i, 7, n, c) for i, n, c in rows], "row_id long, upload_id long, agr_no string, client_name string")
    got = payments.mailing_rejects(agreements, borrowers, uploads).collect()
    assert {r.row_id: (r.reason, r.agr_id, r.stored_no) for r in got} == {
        2: ("spelling", 2, "а-1"), 3: ("name", None, None), 4: ("name", 3, "Б-2"), 5: ("number", None, None), 6: ("number", None, None), 7: ("name", 4, "В-3")
    }


def test_a_claim_for_one_period(spark):
    end, rate = dt.date(2015, 4, 30), {"agr_id": 1, "term": "OVDRATE", "part": 1, "pct": D(20)}
    moves = [move(1, 1, dt.date(2015, 3, 31), 36500, 5)] * 2 + [move(2, 1, dt.date(2015, 4, 9), 5, 5), move(3, 1, dt.date(2015, 4, 9), -5, 711)]
    terms = table(spark, "terms", [{**rate, "term_date": dt.date(2014, 1, 1)}, {**rate, "term_date": dt.date(2015, 4, 5)}])
    got = accruals.overdue_claim_calculation(table(spark, "balance_moves", moves), terms, end).collect()
    assert [tuple(r) for r in got] == [(1, dt.date(2015, 4, 1), end, 30, D(36500), D(20), D("600.00"), D("600.00"))]
    # A higher tranche without a rate takes over on its first movement.
    later = table(spark, "balance_moves", [*moves, move(4, 1, dt.date(2015, 4, 11), 1, 1, part=2)])
    (row,) = accruals.overdue_claim_calculation(later, terms, end).collect()
    assert (row.days, row.interest) == (10, D("200.00"))


def test_rises_and_falls_of_a_rate_are_kept_apart(spark):
    days = [dt.date(2016, 1, 31), dt.date(2016, 2, 3), dt.date(2016, 2, 9)]
    fx = table(spark, "fx_rates", [{"currency": "USD", "rate_date": d, "rate": D(r)} for d, r in zip(days, (60, 62, 61))])
    agreements = table(spark, "agreements", [{"agr_id": i, "currency": c, "is_cession": i == 3} for i, c in ((1, "USD"), (2, "RUR"), (3, "USD"), (4, "USD"))])
    moves = [move(1, 1, days[0], 100, 1), move(2, 2, days[0], 100, 1), move(3, 3, days[0], 100, 1), move(4, 4, days[1], -10, 5)]
    got = revaluation.currency_revaluation_by_month(agreements, table(spark, "balance_moves", moves), fx, days[1], days[1]).collect()
    assert {r.agr_id: tuple(r)[2:] for r in got} == {1: (6000, 0, 200, 100, 6100), 4: (0, -620, 10, 0, -610)}


def test_payment_discipline_by_month(spark):
    end = dt.date(2016, 6, 30)
    agreements = [{"agr_id": i, "client_id": c, "status": 2, "sign_date": dt.date(2016, 1, 10)} for i, c in ((1, 1), (2, 2), (3, 9))]
    borrowers = table(spark, "borrowers", [{"client_id": 1, "flag": 1}, {"client_id": 2, "flag": 2}])
    state = lambda start, day, amount, kind="A": {"agr_id": 1, "part": 0, "kind": kind, "start_date": start, "state_date": day, "amount": D(amount), "is_acquired": False}
    february, march = dt.date(2016, 2, 1), dt.date(2016, 3, 20)
    history = [state(february, february, 5), state(february, dt.date(2016, 4, 30), 0), state(march, march, 5, "I"), state(february, february, 5, "O")]
    tables = table(spark, "agreements", agreements), borrowers
    got = credit_history.credit_history_export(*tables, table(spark, "balance_moves", []), table(spark, "overdue_history", history), end).collect()
    # From June back: 103, 73 and 42 days of the later episode, then 60 and 29 of the earlier one.
    assert [(r.agr_id, r.history, r.debt) for r in got] == [(1, "4323A1", 0)]


def test_a_months_report_replaces_only_its_own(spark, tmp_path):
    agreements = table(spark, "agreements", [{"agr_id": i, "client_id": i, "status": 2, "sign_date": dt.date(2016, 1, 10)} for i in (1, 2)])
    borrowers, empty = table(spark, "borrowers", [{"client_id": 1, "flag": 1}]), [table(spark, n, []) for n in ("balance_moves", "overdue_history")]
    for end, people in ((dt.date(2016, 1, 31), borrowers), (dt.date(2016, 2, 29), borrowers), (dt.date(2016, 2, 29), borrowers.limit(0))):
        report = credit_history.credit_history_export(agreements, people, *empty, end)
        stored = jobs.write_credit_history(report, agreements, people, end, str(tmp_path))
        assert [r.history for r in stored.collect()] == (["1" * end.month] if people is borrowers else [])
    january = jobs.read_day(spark, f"{tmp_path}/report", jobs.CREDIT_HISTORY_SCHEMA, dt.date(2016, 1, 31))
    assert [r.agr_id for r in january.collect()] == [1]
    unknown = jobs.read_day(spark, f"{tmp_path}/quarantine", "agr_id BIGINT, client_id BIGINT, reason STRING, as_of DATE", dt.date(2016, 1, 31))
    assert [r.agr_id for r in unknown.collect()] == [2]
