"""Values that must survive conversion, export and validation unchanged."""

import datetime as dt
import decimal
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanbook.functions.common import money, per_rate
from loanbook.operators.quality import late_arrival_report
from loanbook.operators.registers import write_register
from loanbook.operators.reserves import reserve_movement
from loanbook.plans.ingest import _account_ok
from loanbook.reports import business_date
from loanbook.sources.tables import SCHEMAS, LoanBook


def test_conversion_rounds_once(spark):
    # 767.46499977 roubles' worth: 6 places would round it up twice.
    row = spark.sql("SELECT CAST('767.46499977' AS DECIMAL(35,8)) AS roubles, CAST(1 AS DECIMAL(12,6)) AS rate")
    assert row.select(money(per_rate(F.col("roubles"), F.col("rate")))).first()[0] == decimal.Decimal("767.46")


def test_register_keeps_blanks_and_quotes(spark):
    path = tempfile.mkdtemp(prefix="register-")
    write_register(spark.createDataFrame([(' A "b" ', "c")], "name string, other string"), path)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(os.path.join(path, "*", "part-*")))
    assert text == '" A ""b"" ",c\n'


def test_account_with_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("1" * 20,), ("1" * 20 + "\n",)], "a string")
    assert [r[0] for r in rows.select(_account_ok("a")).collect()] == [True, False]


def one_row(spark, table, **values):
    """A row of ``table`` with these values and NULL elsewhere."""
    empty = spark.createDataFrame([()], "struct<>").select(F.from_json(F.lit("{}"), SCHEMAS[table]).alias("r")).select("r.*")
    return empty.withColumns({k: F.lit(v).cast(empty.schema[k].dataType) for k, v in values.items()})


def test_reserve_effects_round_once(spark):
    agreements = one_row(spark, "agreements", agr_id=1, currency="USD", status=2, sign_date="2010-01-01")
    # 0.01 x 0.999999 x 50 %: just under half a kopeck.
    moves = one_row(spark, "balance_moves", move_id=1, agr_id=1, balance_type=6, move_date="2016-08-01", amount="0.01")
    coef = one_row(spark, "terms", agr_id=1, term="RESCOEF", term_date="2010-01-01", pct="50")
    fx = one_row(spark, "fx_rates", currency="USD", rate_date="2010-01-01", rate="0.999999")
    events = spark.createDataFrame([], SCHEMAS["loan_events"])
    assert reserve_movement(agreements, moves, events, coef, fx, dt.date(2016, 10, 15)).collect() == []


def test_late_arrivals_do_not_depend_on_the_time_zone(spark, tmp_path):
    moves = one_row(spark, "balance_moves", move_id=1, move_date="2016-08-01")
    moves = moves.withColumn("loaded_at", F.lit("2016-08-03 23:30:00").cast("timestamp_ntz"))
    moves.write.parquet(str(tmp_path / "balance_moves.parquet"))
    events = spark.createDataFrame([], SCHEMAS["loan_events"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "Europe/Moscow"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(late_arrival_report(LoanBook(spark, str(tmp_path)).balance_moves, events).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] and found[0][0].load_day == dt.date(2016, 8, 3)


def test_renamed_column_fails(spark, tmp_path):
    rates = one_row(spark, "fx_rates", currency="USD").withColumnRenamed("rate", "price")
    rates.write.parquet(str(tmp_path / "fx_rates.parquet"))
    with pytest.raises(ValueError, match="fx_rates .*rate missing"):
        LoanBook(spark, str(tmp_path)).fx_rates


def test_new_file_in_a_month_moves_the_business_date(spark, tmp_path):
    month = str(tmp_path / "balance_moves.parquet" / "move_month=2016-08-01")
    for day in ("2016-08-01", "2016-08-09"):
        one_row(spark, "balance_moves", move_id=1, move_date=day).write.mode("append").parquet(month)
        assert business_date(LoanBook(spark, str(tmp_path))) == dt.date.fromisoformat(day)
