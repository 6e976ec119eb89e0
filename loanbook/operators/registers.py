"""Registers, mailing lists, payment look-ups and the logon audit.

Address lists are nested in each borrower row and are read with array
functions; uploaded lists (mailing rows, transaction numbers) are DataFrames
and meet the large tables through joins that adaptive execution turns into
broadcasts when the list is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.common import unique_rows
from loanbook.sources.sinks import run_folder


def address_of(addr_type, field: str | None = None) -> Column:
    """The first address of the given type in ``addresses`` (or one of its fields)."""
    t = addr_type if isinstance(addr_type, Column) else F.lit(addr_type)
    a = F.get(F.filter("addresses", lambda x: x["addr_type"] == t), 0)
    return a if field is None else a[field]


def active_agreements(agreements: DataFrame) -> DataFrame:
    """Agreements in active status (2)."""
    return agreements.where(F.col("status") == 2).select(
        "agr_id", "agr_no", "client_id", "branch_id", "currency", "sign_date", "end_date"
    )


# Borrower flags of individuals and sole traders.
RETAIL_FLAGS = (1, 4)


def phones_text() -> Column:
    """``'тел. ' + phones + ' '`` (or one space) followed by ``'факс ' + fax`` (or one space)."""
    joined = F.concat_ws(", ", "phone1", "phone2", "phone3")
    any_phone = F.coalesce("phone1", "phone2", "phone3").isNotNull()
    phone_part = F.when(any_phone, F.concat(F.lit("тел. "), joined, F.lit(" "))).otherwise(F.lit(" "))
    fax_part = F.when(F.col("fax").isNotNull(), F.concat(F.lit("факс "), F.col("fax"))).otherwise(
        F.lit(" ")
    )
    return F.concat(phone_part, fax_part)


def borrower_register(agreements: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Active agreements of individuals and sole traders with documents, addresses, phones.

    Sorted by flag descending, then name (code-point order).
    """
    b = borrowers.where(F.col("flag").isin(list(RETAIL_FLAGS))).select(
        "client_id",
        "flag",
        "name",
        "doc_type",
        "doc_series",
        "doc_number",
        "doc_date",
        "doc_issuer",
        "tax_no",
        address_of(1, "full_text").alias("registered_address"),
        F.coalesce(address_of(3, "full_text"), address_of(2, "full_text")).alias("actual_address"),
        phones_text().alias("phones"),
    )
    a = agreements.where(F.col("status") == 2).select("agr_id", "agr_no", "client_id")
    return (
        a.join(b, "client_id")
        .select(
            "agr_id",
            "agr_no",
            "client_id",
            "flag",
            "name",
            "doc_type",
            "doc_series",
            "doc_number",
            "doc_date",
            "doc_issuer",
            "tax_no",
            "registered_address",
            "actual_address",
            "phones",
        )
        .orderBy(F.col("flag").desc(), F.col("name").asc(), F.col("agr_id").asc())
    )


def write_register(register: DataFrame, path: str) -> str:
    """Write the sorted register as CSV into a new run folder under ``path``.

    Values stand as stored, outer blanks included; quotes are doubled. The part
    files have no header line, so together they are one file; the columns are
    those of ``register``.

    The register is globally sorted, so Spark range-partitions it and each
    task writes one ordered slice; the part files in name order are the
    register, and no task holds all of it.  Returns the folder written.
    """
    target = run_folder(path)
    register.write.mode("errorifexists").options(
        header=False,
        encoding="UTF-8",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(target)
    return target


# Address types in order of preference for letters: postal, actual, registered.
MAIL_ADDRESS_PRIORITY = (2, 3, 1)


def chosen_address_type(type_offset: int = 0) -> Column:
    """The first present address type in mailing priority order."""
    present = F.transform("addresses", lambda a: a["addr_type"])
    choice = None
    for t in MAIL_ADDRESS_PRIORITY:
        hit = F.array_contains(present, F.lit(t + type_offset))
        choice = F.when(hit, F.lit(t)) if choice is None else choice.when(hit, F.lit(t))
    return choice


MAILING_UPLOAD_SCHEMA = "agr_no STRING, client_name STRING"


def read_mailing_upload(spark, path: str, sep: str = ";", header: bool = True) -> DataFrame:
    """An uploaded mailing list file: ``agr_no`` and ``client_name`` per line, kept byte for byte.

    Matching is exact, so the reader keeps leading and trailing blanks and
    case as written; empty fields stay empty strings rather than NULL.
    """
    return (
        spark.read.schema(MAILING_UPLOAD_SCHEMA)
        .option("sep", sep)
        .option("header", header)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )


def mailing_matches(
    agreements: DataFrame, borrowers: DataFrame, mailing: DataFrame, carried: Sequence[Column | str] = ("addresses",)
) -> DataFrame:
    """Uploaded ``(agr_no, client_name)`` rows matched exactly to agreements and borrowers.

    Every list row yields one row per matching agreement, so repeated list
    rows repeat.  ``carried`` are columns of ``borrowers`` for the callers; they
    are computed before the join, so that only they travel, not all addresses.
    """
    lst = mailing.select("agr_no", "client_name")
    a = agreements.select("agr_id", "agr_no", "client_id")
    b = borrowers.select("client_id", F.col("name").alias("client_name"), *carried)
    return lst.join(a, "agr_no").join(b, ["client_id", "client_name"])


def mailing_list(
    agreements: DataFrame,
    borrowers: DataFrame,
    mailing: DataFrame,
    debt_text: DataFrame,
    type_offset: int = 0,
) -> DataFrame:
    """Mailing rows with the preferred address, addresses 1 and 2, and the debt text."""
    address = [
        F.col("address_type").cast("int").alias("address_type"),
        address_of(F.col("address_type") + type_offset, "postcode").alias("postcode"),
        address_of(1 + type_offset, "full_text").alias("address_1"),
        address_of(2 + type_offset, "full_text").alias("address_2"),
    ]
    chosen = borrowers.withColumn("address_type", chosen_address_type(type_offset))
    out = mailing_matches(agreements, chosen, mailing, address)
    return out.join(debt_text.select("agr_id", "debt_text"), "agr_id", "left").select(
        "agr_no", "client_name", "agr_id", "address_type", "postcode", "address_1", "address_2", "debt_text"
    ).orderBy(F.upper("client_name").asc_nulls_last(), "agr_no", "agr_id")


def postal_record(name: Column, address: Column) -> Column:
    """One semicolon-separated letter record for an address struct; NULL without one."""

    def part(field: str, upper: bool = False) -> Column:
        v = F.coalesce(address[field], F.lit(""))
        return F.upper(v) if upper else v

    rec = F.concat(
        F.lit(";"), part("postcode"),
        F.lit(";"), part("region", True),
        F.lit(";"), part("area", True),
        F.lit(";"), part("city", True),
        F.lit(";;"), F.coalesce(name, F.lit("")),
        F.lit(";0.016;0;0;0;0;0;1;;"),
        part("settlement_type"), F.lit(" "), part("settlement"),
        F.lit(";"), part("street"), F.lit(" "), part("street_type"),
        F.lit(";"), part("house"),
        F.lit(";;;"), part("block"),
        F.lit(";"), part("building"),
        F.lit(";;"), part("flat"),
        F.lit(";"),
    )
    return F.when(address.isNull(), F.lit(None).cast("string")).otherwise(F.translate(rec, "\t", " "))


def postal_export(
    agreements: DataFrame,
    borrowers: DataFrame,
    mailing: DataFrame,
    debt_text: DataFrame,
    type_offset: int = 0,
) -> DataFrame:
    """Mailing rows with their letter record: ``agr_no, client_name, agr_id, record, debt_text``."""
    chosen = borrowers.withColumn("address_type", chosen_address_type(type_offset))
    record = postal_record(F.col("name"), address_of(F.col("address_type") + type_offset)).alias("record")
    out = mailing_matches(agreements, chosen, mailing, [record])
    return out.join(debt_text.select("agr_id", "debt_text"), "agr_id", "left").select(
        "agr_no", "client_name", "agr_id", "record", "debt_text"
    ).orderBy(F.upper("client_name").asc_nulls_last(), "agr_no", "agr_id")


def missing_addresses(
    agreements: DataFrame, borrowers: DataFrame, mailing: DataFrame, type_offset: int = 0
) -> DataFrame:
    """Mailing rows whose chosen address is absent or has no settlement, street or house."""
    m = mailing_matches(agreements, borrowers, mailing).withColumn(
        "address_type", chosen_address_type(type_offset)
    )
    chosen = address_of(F.col("address_type") + type_offset)

    def empty(field: str) -> Column:
        return F.coalesce(chosen[field], F.lit("")) == ""

    reason = F.when(F.col("address_type").isNull(), F.lit("no address")).when(
        empty("settlement") & empty("street") & empty("house"), F.lit("empty address")
    )
    return m.select(
        "agr_no", "client_name", "agr_id", F.col("address_type").cast("int").alias("address_type"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def logon_audit(
    logons: DataFrame,
    start=None,
    end=None,
    users: Sequence[str] = (),
    hosts: Sequence[str] = (),
) -> DataFrame:
    """``LOGON`` rows strictly between two instants, less listed users and hosts (exact match)."""
    cond = (F.col("action") == "LOGON") & F.col("username").isNotNull() & F.col("host").isNotNull()
    if start is not None:
        cond = cond & (F.col("ts") > F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end).cast("timestamp"))
    if users:
        cond = cond & ~F.col("username").isin(list(users))
    if hosts:
        cond = cond & ~F.col("host").isin(list(hosts))
    return logons.where(cond).select(
        "entry_id", "ts", "username", "os_user", "host", "terminal", "returncode"
    )


PAYMENT_COLUMNS = [
    "trn_id", "trn_sub", "trn_date", "debit_account", "credit_account", "currency", "amount", "uin", "purpose",
]


def payment_lookup(postings: DataFrame, trn_ids=None, uins=None) -> DataFrame:
    """Postings whose trn_id is listed or whose uin equals a listed value, once per (trn_id, trn_sub).

    ``trn_ids`` and ``uins`` are Python lists (pushed to the scan as ``IN``
    filters) or one-column DataFrames (semi-joined).
    """
    p = postings.select(*PAYMENT_COLUMNS)
    parts = []
    for col, wanted in (("trn_id", trn_ids), ("uin", uins)):
        if wanted is None:
            continue
        if isinstance(wanted, DataFrame):
            keys = wanted.select(F.col(wanted.columns[0]).alias(col)).where(F.col(col).isNotNull()).distinct()
            parts.append(p.join(keys, col, "left_semi"))
        elif len(wanted):
            parts.append(p.where(F.col(col).isin(list(wanted))))
    if not parts:
        return p.limit(0)
    hit = parts[0]
    for extra in parts[1:]:
        hit = hit.unionByName(extra)
    return unique_rows(hit, ["trn_id", "trn_sub"])


# Payment-gateway detail keys extracted by default.
DETAIL_KEYS = ("INN", "KPP", "KBK", "OKTMO", "PAYER", "STATUS")


def extract_fields(postings: DataFrame, keys: Sequence[str] = DETAIL_KEYS) -> DataFrame:
    """One column per key from the ``key=value;...`` details of each posting.

    The first field starting with ``key=`` wins; its value is everything
    after the first ``=``; case-sensitive, untrimmed; empty or missing is NULL.
    """
    p = unique_rows(postings.select("trn_id", "trn_sub", "details"), ["trn_id", "trn_sub"])
    fields = F.split(F.col("details"), ";")
    cols = []
    for k in keys:
        prefix = k + "="
        hit = F.get(F.filter(fields, lambda f: f.startswith(prefix)), 0)
        value = F.substring(hit, len(prefix) + 1, 1 << 30)
        cols.append(F.nullif(value, F.lit("")).alias(k.lower()))
    return p.select("trn_id", "trn_sub", *cols)


def write_postal_file(export: DataFrame, path: str) -> str:
    """Write the non-NULL records of ``postal_export`` as text into a new run folder under ``path``.

    ``export`` is globally sorted, so Spark range-partitions it and every
    task writes one ordered slice; the part files, taken in name order, are
    the letter file (``part-00000`` holds the first letters).  No task or
    driver ever holds the whole list.  Returns the folder written.
    """
    target = run_folder(path)
    (
        export.where(F.col("record").isNotNull())
        .select("record")
        .write.mode("errorifexists")
        .text(target)
    )
    return target
