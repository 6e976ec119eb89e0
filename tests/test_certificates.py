"""Certificate texts: debts on each request's own day, wording, and signatories."""

import datetime as dt
import glob

from pyspark.sql import functions as F
from loanbook.functions import running
from loanbook.operators import certificates


def test_marks_are_filled_once(spark):
    # Made-up wording; the name itself looks like a mark.
    row = spark.createDataFrame([("{name} owes {total}{x} {N-2} { {{name}}\n{name}", "A {total}", None)], "text string, name string, total string")
    filled = certificates.filled(F.col("text"), {"name": F.col("name"), "total": F.col("total")})
    assert row.select(filled).first()[0] == "A {total} owes {x} {N-2} { {A {total}}\nA {total}"
    assert row.select(certificates.filled(F.lit(None).cast("string"), {"name": F.col("name")})).first()[0] is None


def test_wording_is_that_of_the_day(spark):
    versions = [("A", dt.date(2015, 1, 1), "old"), ("A", dt.date(2015, 1, 4), "new"), ("B", dt.date(2015, 1, 3), "other")]
    texts = spark.createDataFrame(versions * 2, "code string, valid_from date, text string")
    got = certificates.wording_by_day(texts, dt.date(2014, 12, 31), dt.date(2015, 1, 4)).collect()
    assert {r.day.day: r.wording for r in got} == {1: {"A": "old"}, 2: {"A": "old"}, 3: {"A": "old", "B": "other"}, 4: {"A": "new", "B": "other"}}


def test_signatories_print_initials_first(spark):
    names = ["Петров Пётр Сергеевич", " Сидорова  Ольга Ивановна", "Ким Ли", "Анна", None]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in rows.select(certificates.initials_and_surname(F.col("name"))).collect()]
    assert got == ["П. С. Петров", "О. И. Сидорова", "Л. Ким", "Анна", None]


def test_running_totals_do_not_add_wide_rows_up_in_memory(spark):
    changes = spark.sql("select 1L agr_id, date'2024-01-01' + i day, i amount from (select explode(array(0, 0, 1, 3)) i)")
    probes = spark.sql("select 1L agr_id, explode(array(date'2024-01-02', date'2024-01-02', date'2023-12-31', date'2024-01-04')) day")
    totals = running.totals_at(changes, probes, ["amount"])
    assert [r.amount for r in totals.orderBy("day").collect()] == [0, 1, 4]
    plan = running.totals_at(changes, probes, ["amount"])._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate(" in line and "sum(" in line]
