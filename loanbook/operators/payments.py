"""Texts from outside matched to the book: received payments and uploaded mailing lists.

Agreement numbers arrive misspelt.  Each side is brought to one spelling and
joined on it, so no text is compared with more than its own candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.common import MONEY, as_date, nz

#: Latin capitals and the Cyrillic ones that look like them.
LATIN, CYRILLIC = "ABCEHKMOPTXY", "АВСЕНКМОРТХУ"


def _trimmed(text: Column) -> Column:
    """Without outer white space of any kind."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def number_key(text: Column) -> Column:
    """An agreement number in capitals, with Latin look-alikes read as Cyrillic."""
    return F.translate(F.upper(_trimmed(text)), LATIN, CYRILLIC)


def _alike(text: Column) -> Column:
    """Equal for texts that differ only in case and white space."""
    return F.upper(F.regexp_replace(_trimmed(text), r"(?U)\s+", " "))


def match_repayments(agreements: DataFrame, borrowers: DataFrame, received: DataFrame) -> DataFrame:
    """Find the agreement that each received payment is meant for: ``payment_id, agr_id, basis``.

    ``received``: payment_id, payer_tax_no, purpose; other columns are ignored.
    The agreement is the active one that the purpose names by its number; of
    several, the payer's own.  Where the purpose names none, it is the payer's
    only active agreement.  ``basis`` is ``number`` or ``payer``; without a single
    candidate agr_id is NULL and ``basis`` is ``several`` or ``none``.
    """
    owned = agreements.join(borrowers.select("client_id", "tax_no"), "client_id", "left")
    owned = owned.select("agr_id", "status", "tax_no", number_key(F.col("agr_no")).alias("number"))
    active = F.col("status") == 2

    def only(wanted: Column, name: str) -> list[Column]:
        """The smallest and the largest agreement: they are equal if there is just one."""
        found = F.when(wanted, F.col("agr_id"))
        return [F.min(found).alias(f"{name}_low"), F.max(found).alias(f"{name}_high")]

    words = F.array_distinct(F.regexp_extract_all(F.col("purpose"), F.lit(r"[\p{L}\p{Nd}/-]+"), F.lit(0)))
    named = received.select("payment_id", "payer_tax_no", F.explode(words).alias("number")).withColumn("number", number_key(F.col("number")))
    # Most texts share a word such as "agreement". Only the numbers are kept in memory, so those rows just pass by.
    named = named.join(owned.hint("shuffle_hash"), "number").groupBy("payment_id").agg(
        *only(active, "named"), *only(active & (F.col("tax_no") == F.col("payer_tax_no")), "own"), F.lit(True).alias("names")
    )
    # One row for each payer, so a payer with many payments meets a single row.
    payers = owned.where(active & F.col("tax_no").isNotNull()).groupBy(F.col("tax_no").alias("payer_tax_no")).agg(*only(active, "payer"))
    found = received.select("payment_id", "payer_tax_no").join(named, "payment_id", "left").join(payers, "payer_tax_no", "left")
    low, high = (
        F.when(F.col("names"), F.coalesce(f"own_{end}", f"named_{end}")).otherwise(F.col(f"payer_{end}")) for end in ("low", "high")
    )
    basis = F.when(low.isNull(), "none").when(low != high, "several").when(F.col("names"), "number").otherwise("payer")
    return found.select("payment_id", F.when(low == high, low).alias("agr_id"), basis.alias("basis"))


def allocate_repayments(agreements: DataFrame, dues: DataFrame, received: DataFrame, matches: DataFrame, as_of) -> DataFrame:
    """Spread matched payments over unpaid interest, fees and fines: ``payment_id, due_id, agr_id, amount``.

    ``received``: payment_id, received_date, amount, currency; ``matches``:
    payment_id, agr_id.  Within an agreement the oldest payment covers the oldest
    due first.  What a payment leaves over has a row without a due_id.

    Laid end to end, an agreement's dues and its payments both cut one line of
    money.  Each piece between two cuts belongs to one due and one payment, so
    there are never more rows than dues and payments together.
    """
    d = as_date(as_of)
    paid = (
        received.where((F.col("received_date") <= d) & (F.col("amount") > 0))
        .join(matches.where("agr_id is not null").select("payment_id", "agr_id"), "payment_id")
        .join(agreements.select("agr_id", "currency"), ["agr_id", "currency"])
    )
    item = F.col("item")
    served = (
        ((item == "INT") & F.col("row_type").isin("R", "O")) | ((item == "FEE") & (F.col("row_type") == "R")) | (item == "FINE")
    )
    left = nz(F.col("total")) - nz(F.col("paid"))
    unpaid = dues.where(served & (F.col("due_date") <= d) & (left > 0)).withColumn("left", left)

    def ends(rows: DataFrame, amount: str, order: list, due: str, payment: str) -> DataFrame:
        so_far = Window.partitionBy("agr_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ids = (F.expr(due).cast("long").alias("due_id"), F.expr(payment).cast("long").alias("payment_id"))
        return rows.select("agr_id", F.sum(amount).over(so_far).cast(MONEY).alias("end"), *ids)

    turn = F.when(item == "INT", 0).when(item == "FEE", 1).otherwise(2)
    cuts = ends(unpaid, "left", ["due_date", turn, "due_id"], "due_id", "null").unionByName(
        ends(paid, "amount", ["received_date", "payment_id"], "null", "payment_id")
    )
    cuts = cuts.groupBy("agr_id", "end").agg(F.max("due_id").alias("due_id"), F.max("payment_id").alias("payment_id"))
    # From the far end on, the last id seen is that of the first due or payment to end here or later.
    onward = Window.partitionBy("agr_id").orderBy(F.desc("end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce(F.lead("end").over(Window.partitionBy("agr_id").orderBy(F.desc("end"))), F.lit(0))
    pieces = cuts.select(
        F.last("payment_id", ignorenulls=True).over(onward).alias("payment_id"),
        F.last("due_id", ignorenulls=True).over(onward).alias("due_id"),
        "agr_id",
        (F.col("end") - start).cast(MONEY).alias("amount"),
    )
    return pieces.where("payment_id is not null")


def mailing_rejects(agreements: DataFrame, borrowers: DataFrame, mailing: DataFrame) -> DataFrame:
    """List rows whose number and name match no agreement exactly, with the reason and the agreement probably meant.

    ``mailing``: row_id, upload_id, agr_no, client_name.  Agreements are near if
    their number differs only in case and white space.  ``reason`` is ``number``
    without a near one, ``spelling`` if a near one's borrower has such a name too,
    else ``name``.  The agreement is given if there is just one.
    """
    people = borrowers.select("client_id", F.col("name").alias("stored_name"))
    stored = agreements.join(people, "client_id", "left").select("agr_id", F.col("agr_no").alias("stored_no"), "stored_name")
    near = mailing.withColumn("number", _alike(F.col("agr_no"))).join(stored.withColumn("number", _alike(F.col("stored_no"))), "number", "left")
    exact = (F.col("agr_no") == F.col("stored_no")) & (F.col("client_name") == F.col("stored_name"))
    named = _alike(F.col("client_name")) == _alike(F.col("stored_name"))
    meant = F.when(F.col("agr_id").isNotNull(), F.struct("agr_id", "stored_no", "stored_name"))
    rows = near.groupBy("row_id", "upload_id").agg(
        F.max(F.coalesce(exact, F.lit(False))).alias("accepted"),
        F.min(meant).alias("near"),
        F.max("agr_id").alias("near_high"),
        F.min(F.when(named, meant)).alias("alike"),
        F.max(F.when(named, F.col("agr_id"))).alias("alike_high"),
    )
    spelt = F.col("alike").isNotNull()
    reason = F.when(F.col("near").isNull(), "number").when(spelt, "spelling").otherwise("name")
    one = F.coalesce("alike", "near")
    single = F.when(one["agr_id"] == F.when(spelt, F.col("alike_high")).otherwise(F.col("near_high")), one)
    rows = rows.where(~F.col("accepted")).select("row_id", "upload_id", reason.alias("reason"), single.alias("meant"))
    return rows.select("row_id", "upload_id", "reason", "meant.agr_id", "meant.stored_no", "meant.stored_name")
