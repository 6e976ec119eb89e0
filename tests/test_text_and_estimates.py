"""Letter texts, vehicle attributes and approximate statistics against brute-force answers."""

import bisect
import datetime as dt
import decimal

from pyspark.sql import functions as F

from loanbook import reports
from loanbook.sources.tables import SCHEMAS, LoanBook

from table_checks import sf_dir


def test_distinct_borrower_estimates_are_within_five_per_cent(spark):
    root = sf_dir("sf0.1")
    got = {r.branch_id: r for r in reports.approx_distinct_borrowers_by_branch(spark, root).collect()}
    b = LoanBook(spark, root)
    d = reports.business_date(b)
    live = b.agreements.where(
        (F.col("sign_date") <= d) & ((F.col("status") == 2) | ((F.col("status") == 3) & (F.col("close_date") > d)))
    )
    exact = {
        r.branch_id: (r.n, r.k)
        for r in live.groupBy("branch_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("client_id").alias("k")).collect()
    }
    assert set(got) == set(exact)
    within = sum(abs(got[k].n_borrowers - exact[k][1]) <= 0.05 * exact[k][1] for k in exact)
    assert within >= 0.95 * len(exact)
    assert all(got[k].n_agreements == exact[k][0] for k in exact)


def test_principal_quantiles_are_within_one_per_cent_of_rank(spark):
    root = sf_dir("sf0.1")
    got = {r.branch_id: r for r in reports.approx_debt_quantiles_by_branch(spark, root).collect()}
    b = LoanBook(spark, root)
    d = reports.business_date(b)
    live = b.agreements.where(
        (F.col("sign_date") <= d) & ((F.col("status") == 2) | ((F.col("status") == 3) & (F.col("close_date") > d)))
    ).select("agr_id", "branch_id")
    bal = reports.balances_in_roubles(spark, root).select("agr_id", "principal")
    values = {}
    for r in live.join(bal, "agr_id", "left").collect():
        values.setdefault(r.branch_id, []).append(r.principal or decimal.Decimal(0))
    for branch, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[branch]
        assert row.n_agreements == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")):
            v = getattr(row, name)
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            target = q * n
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= max(0.01 * n, 1), (branch, name, v, lo, hi, target)


def test_borrower_groups_join_a_long_chain_in_few_rounds(spark, monkeypatch):
    from loanbook.operators import portfolio

    # Made-up chain of 200 clients, each guaranteeing the next one's agreement,
    # plus one client on their own.
    n = 200
    agr = [(i, f"N{i}", i, 1, None, 2, "RUR", dt.date(2015, 1, 1), dt.date(2018, 1, 1), None, False, None, "",
            False, None, None, None, False, [], [], dt.datetime(2015, 1, 1)) for i in range(1, n + 2)]
    coll = [(i, i + 1, 0, 1, "t", 1, "s", None, None, i, None, "О", "d", [], []) for i in range(1, n)]
    agreements = spark.createDataFrame(agr, SCHEMAS["agreements"])
    col = spark.createDataFrame(coll, SCHEMAS["collateral"])
    moves = spark.createDataFrame([], SCHEMAS["balance_moves"])
    kept = []
    materialize = portfolio.materialize
    monkeypatch.setattr(portfolio, "materialize", lambda df: kept.append(df) or materialize(df))
    got = {r.client_id: (r.group_id, r.group_size) for r in
           portfolio.borrower_groups(agreements, col, moves, dt.date(2016, 1, 1)).collect()}
    assert len(kept) - 2 <= 12  # the edges, the first labels, then one table a round
    assert got[n] == (1, n) and got[1] == (1, n)
    assert got[n + 1] == (n + 1, 1)


def test_uploaded_list_is_read_as_written_and_matched_exactly(spark, tmp_path):
    from loanbook.operators import registers

    book = LoanBook(spark, sf_dir("sf0.01"))
    a = book.agreements.join(book.borrowers, "client_id").select("agr_no", "name").orderBy("agr_no").first()
    # Made-up upload: one exact row, the same name with a trailing blank, and the same upper-cased.
    path = tmp_path / "upload.csv"
    path.write_text(
        "agr_no;client_name\n" f"{a.agr_no};{a.name}\n" f"{a.agr_no};{a.name} \n" f"{a.agr_no};{a.name.upper()}\n",
        encoding="utf-8",
    )
    upload = registers.read_mailing_upload(spark, str(path))
    assert [r.client_name for r in upload.collect()] == [a.name, a.name + " ", a.name.upper()]
    matched = registers.mailing_matches(book.agreements, book.borrowers, upload)
    same = (
        book.agreements.join(book.borrowers, "client_id")
        .where((F.col("agr_no") == a.agr_no) & (F.col("name") == a.name))
        .count()
    )
    expected = 1 + (a.name.upper() == a.name)
    assert matched.count() == expected * same
