"""Letters for uploaded lists: their debt sums and addresses, and what their plans send between tasks."""

import datetime as dt
import decimal
import re

from pyspark.sql import functions as F

from loanbook.operators import ledger, registers
from loanbook.sources.tables import SCHEMAS

DAY = dt.date(2020, 1, 31)
TYPES = {f"b{t}": [t] for t in (1, 5, 701, 705, 711)}


def sent_rows(df) -> list[str]:
    """What each exchange of the plan gets its rows from."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [below for line, below in zip(lines, lines[1:]) if "Exchange " in line]


def moves_of(spark, rows):
    moves = spark.createDataFrame(rows, "move_id long, agr_id long, balance_type int, amount string")
    return moves.select(
        "move_id", "agr_id", F.lit(1).alias("part"), "balance_type", F.lit(DAY).alias("move_date"), F.col("amount").cast("decimal(22,2)").alias("amount")
    )


def test_many_balance_columns_count_copies_once_and_keep_empty_rows(spark):
    rows = [(1, 1, 1, "10.00"), (1, 1, 1, "10.00"), (2, 1, 1, "0.01"), (3, 1, 5, "-2.00"), (4, 2, 701, None), (5, None, 1, "7.00"), (6, 3, 99, "1.00")]
    found = {r["agr_id"]: (r["b1"], r["b5"], r["b701"]) for r in ledger.balance_columns(moves_of(spark, rows), DAY, TYPES).collect()}
    money = decimal.Decimal
    assert found == {1: (money("10.01"), money("-2"), money(0)), 2: (0, 0, 0), None: (money(7), 0, 0)}


def test_many_balance_columns_are_not_sent_as_partial_sums(spark):
    sent = sent_rows(ledger.balance_columns(moves_of(spark, []), DAY, TYPES))
    assert sent and not [s for s in sent if s.count("partial_sum") > 1]


def test_events_that_no_rule_names_are_left_out_of_purchase_sums(spark):
    rows = [(1, 1, 794, 701), (1, 1, 794, 701), (2, 1, 793, None), (3, 2, 794, None), (4, 3, 794, 999), (5, 4, 3, 701), (6, 5, 709, 711)]
    events = spark.createDataFrame(rows, "event_id long, agr_id long, event_type int, subtype int").withColumns(
        {"event_date": F.lit(DAY), "amount": F.col("event_id").cast("decimal(22,2)")}
    )
    found = {r["agr_id"]: (r["p701"], r["p711"]) for r in ledger.premium_discount_wide(events, DAY).collect()}
    assert found == {1: (-1, 0), 5: (-6, 6)}
    assert ledger.premium_discount_balance(events, DAY).select("agr_id").distinct().count() == 5


def test_letters_take_the_chosen_address_and_send_no_others(spark):
    # Made-up borrowers: two addresses, none, an unnamed one.
    address = "named_struct('addr_type', {0}, 'full_text', 'text {0}', 'postcode', '{0}')"
    borrowers = spark.sql(
        f"SELECT * FROM VALUES (1L, 'A b', array({address.format(1)}, {address.format(3)})), (2L, 'C', array()), (3L, NULL, array({address.format(2)})) AS t(client_id, name, found)"
    )
    kind = spark.createDataFrame([], SCHEMAS["borrowers"]).schema["addresses"].dataType
    borrowers = borrowers.select("client_id", "name", F.from_json(F.to_json("found"), kind).alias("addresses"))
    agreements = spark.createDataFrame([(10, "N1", 1), (20, "N2", 2), (30, "N3", 3)], "agr_id long, agr_no string, client_id long")
    uploaded = spark.createDataFrame([("N1", "A b"), ("N1", "A b"), ("N1", "a b"), ("N2", "C"), ("N3", None)], "agr_no string, client_name string")
    texts = spark.createDataFrame([(10, "debt")], "agr_id long, debt_text string")

    letters = registers.mailing_list(agreements, borrowers, uploaded, texts)
    one = ("N1", "A b", 10, 3, "3", "text 1", None, "debt")
    assert [tuple(r) for r in letters.collect()] == [one, one, ("N2", "C", 20, None, None, None, None, None)]
    export = registers.postal_export(agreements, borrowers, uploaded, texts)
    assert [(r["agr_no"], r["record"]) for r in export.collect()] == [("N1", ";3;;;;;A b;0.016;0;0;0;0;0;1;; ; ;;;;;;;;")] * 2 + [("N2", None)]
    for df in (letters, export):
        named = [s for s in sent_rows(df) if "client_name" in s]
        assert named and not [s for s in named if re.search(r"[\[ ]addresses#\d+[\],]", s)]
