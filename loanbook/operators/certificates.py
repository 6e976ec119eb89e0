"""Debt certificates: header, signatory and printed text of every request.

Requests are a table, each with a business date of its own, so one plan serves
a whole run.  Rates and wording are looked up once per distinct date; debts
come from running totals read at the requested days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.asof import latest_per_row
from loanbook.functions.fx import unique_rates
from loanbook.operators.statements import LINE_NUMBERS, certificate_party, certificate_total, debt_lines_at, sentence_number

# Russian month names, January to December.
MONTHS = (
    "январь", "февраль", "март", "апрель", "май", "июнь",
    "июль", "август", "сентябрь", "октябрь", "ноябрь", "декабрь",
)

DATE_FORMAT = "dd.MM.yyyy"
HEADER_RATE_CURRENCIES = ("USD", "EUR")


def rates_on_days(fx: DataFrame, days: DataFrame) -> DataFrame:
    """``day`` with the dollar and euro rates of that day and the day before, for distinct ``days``."""
    both = days.select(F.explode(F.array(F.col("day"), F.date_sub("day", 1))).alias("day")).distinct()
    probes = both.select("day", F.explode(F.array(*[F.lit(c) for c in HEADER_RATE_CURRENCIES])).alias("currency"))
    rates = latest_per_row(probes, ["currency"], "day", unique_rates(fx), ["currency"], "rate_date", ["rate"])
    wide = rates.groupBy("day").pivot("currency", list(HEADER_RATE_CURRENCIES)).agg(F.first("rate"))
    today = wide.select("day", F.col("USD").alias("usd_rate"), F.col("EUR").alias("eur_rate"))
    before = wide.select(
        F.date_add("day", 1).alias("day"), F.col("USD").alias("usd_rate_previous"), F.col("EUR").alias("eur_rate_previous")
    )
    return days.join(today, "day", "left").join(before, "day", "left")


def certificate_header(requests: DataFrame, users: DataFrame, fx: DataFrame, printed_at: dt.datetime | None = None) -> DataFrame:
    """Header fields of each certificate request.

    The business date with the days around it and the first day of the next
    month, the month's name and the year, the issuing user (NULL if unknown), and
    the dollar and euro rates in force that day and the day before.
    ``printed_at`` is when the certificates are printed, by default now.
    """
    run = F.lit(printed_at) if printed_at is not None else F.current_timestamp()
    d = F.col("business_date")

    def day(value: Column, name: str) -> Column:
        return F.date_format(value, DATE_FORMAT).alias(name)

    rates = rates_on_days(fx, requests.select(d.alias("day")).distinct()).withColumnRenamed("day", "business_date")
    staff = users.select(
        "user_id",
        "login",
        F.col("full_name").alias("user_name"),
        F.col("short_name").alias("user_short_name"),
        F.col("phone").alias("user_phone"),
        F.col("position").alias("user_position"),
    ).dropDuplicates(["user_id"])
    return requests.join(staff, "user_id", "left").join(rates, "business_date", "left").select(
        "request_id",
        "agr_id",
        run.cast("timestamp").alias("printed_at"),
        day(d, "today"),
        day(F.date_add(d, 1), "next_day"),
        day(F.date_sub(d, 1), "previous_day"),
        day(F.date_add(F.last_day(d), 1), "next_month"),
        F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(d)).alias("month_name"),
        F.date_format(d, "yyyy").alias("year"),
        "login",
        "user_name",
        "user_short_name",
        "user_phone",
        "user_position",
        "usd_rate",
        "eur_rate",
        "usd_rate_previous",
        "eur_rate_previous",
    )


def initials_and_surname(full_name: Column) -> Column:
    """``Surname Given Patronymic`` as ``G. P. Surname``; missing names are left out."""
    parts = F.split(F.trim(full_name), r"\s+")
    initials = F.transform(F.slice(parts, 2, 2), lambda name: F.concat(F.substring(name, 1, 1), F.lit(".")))
    return F.when(full_name.isNotNull(), F.concat_ws(" ", initials, F.get(parts, 0)))


def certificate_signatory(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Who signs each certificate: name, position, authority and office.

    ``short_name`` has the initials first, and a blank office name shows as NULL.
    Requests without a known signatory stay, with NULLs.
    """
    signers = users.select(
        F.col("user_id").alias("signatory_id"),
        "full_name",
        initials_and_surname(F.col("full_name")).alias("short_name"),
        "position",
        "authority",
        F.date_format("authority_date", DATE_FORMAT).alias("authority_date"),
        F.nullif(F.trim("office_name"), F.lit("")).alias("office_name"),
        "town",
        F.col("address").alias("office_address"),
    ).dropDuplicates(["signatory_id"])
    return requests.select("request_id", "agr_id", "signatory_id").join(signers, "signatory_id", "left").select(
        "request_id", "agr_id", *signers.columns
    )


def wording_by_day(texts: DataFrame, first, last) -> DataFrame:
    """``day, wording``: the texts in force on each day from ``first`` to ``last``, by code.

    Bounded by the calendar and the number of codes, not by the requests.
    """
    lo, hi = F.lit(first), F.lit(last)
    next_version = F.lead("valid_from").over(Window.partitionBy("code").orderBy("valid_from"))
    spans = (
        texts.dropDuplicates(["code", "valid_from"])
        .withColumn("until", F.coalesce(F.date_sub(next_version, 1), hi))
        .where((F.col("valid_from") <= hi) & (F.col("until") >= lo))
    )
    days = spans.select("code", "text", F.explode(F.sequence(F.greatest("valid_from", lo), F.least("until", hi))).alias("day"))
    return days.groupBy("day").agg(F.map_from_entries(F.collect_list(F.struct("code", "text"))).alias("wording"))


def filled(text: Column, values: dict[str, Column]) -> Column:
    """``text`` with each mark ``{name}`` replaced by its value (NULL: nothing).

    The text is cut into marks and what stands between them, and each piece is
    looked up once, so marks inside inserted values and unknown marks stay as
    they are.
    """
    pieces = F.regexp_extract_all(text, F.lit(r"(\{[^{}]*\}|\{|[^{]+)"), 1)
    table = F.create_map(*[c for name, value in values.items() for c in (F.lit(f"{{{name}}}"), F.coalesce(value, F.lit("")))])
    return F.array_join(F.transform(pieces, lambda piece: F.coalesce(F.try_element_at(table, piece), piece)), "")


def issue_certificates(
    requests: DataFrame,
    texts: DataFrame,
    users: DataFrame,
    agreements: DataFrame,
    borrowers: DataFrame,
    moves: DataFrame,
    events: DataFrame,
    dues: DataFrame,
) -> DataFrame:
    """The printed texts of every request for a known agreement.

    ``notice`` tells of the purchase of a purchased loan, ``sentence`` states the
    debt at the business date, ``lines`` lists it, and ``signer`` and ``town``
    stand below.  Wording is that in force on the business date.
    """
    requests = requests.dropDuplicates(["request_id"])
    span = requests.agg(F.min("business_date"), F.max("business_date")).first()
    asked = requests.select("agr_id", F.col("business_date").alias("day")).distinct()
    known = asked.join(agreements.select("agr_id"), "agr_id", "left_semi")
    lines = debt_lines_at(agreements, moves, events, dues, known)
    total = sum((F.col(f"l{n}") for n in LINE_NUMBERS), F.lit(0))
    debts = lines.select("*", *certificate_total(total))

    party = certificate_party(agreements, borrowers)
    sex = agreements.select("agr_id", "client_id", "currency").join(borrowers.select("client_id", "sex"), "client_id", "left")
    signers = users.select(F.col("user_id").alias("signatory_id"), F.col("full_name").alias("signer"), "town").dropDuplicates(["signatory_id"])
    rows = (
        requests.withColumnRenamed("business_date", "day")
        .join(debts, ["agr_id", "day"])
        .join(party, "agr_id")
        .join(sex.select("agr_id", "currency", "sex"), "agr_id")
        .join(wording_by_day(texts, *span), "day", "left")
        .join(signers, "signatory_id", "left")
    )

    def worded(*code: Column) -> Column:
        return F.try_element_at("wording", F.concat(*code))

    marks = {
        "name": F.col("client_name"),
        "agr_no": F.col("agr_no"),
        "signed": F.col("sign_text"),
        "date": F.date_format("day", DATE_FORMAT),
        "total": F.col("total_text"),
        "currency": F.col("currency"),
    }
    number = sentence_number(F.col("has_debt"), F.col("purchased")).cast("string")
    gender = F.when(F.col("sex") == "F", "F").otherwise("M")
    notice = F.when(F.col("purchased"), worded(F.lit("NOTICE-"), F.col("notice_form"), F.lit("-"), F.col("seller")))
    entries = F.array(
        *[
            F.when(
                F.col(f"l{n}") != 0,
                F.concat(F.coalesce(worded(F.lit(f"LINE-{n}")), F.lit("")), F.lit("\t"), F.col(f"l{n}").cast("string")),
            )
            for n in LINE_NUMBERS
        ]
    )
    return rows.select(
        "request_id",
        "agr_id",
        filled(notice, marks).alias("notice"),
        filled(worded(F.lit("SENTENCE-"), number, F.lit("-"), gender), marks).alias("sentence"),
        F.nullif(F.array_join(entries, "\n"), F.lit("")).alias("lines"),
        "signer",
        "town",
    )
