"""Declared schemas of the loan-book extracts and a loader that enforces them.

Every job reads its inputs through :func:`read_table`, so a file whose columns
drift from the declared types fails at planning time instead of producing
silently re-typed numbers.  Money is ``decimal(22,2)``, rates ``decimal(12,6)``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

MONEY = "DECIMAL(22,2)"
RATE = "DECIMAL(12,6)"

_LINK = (
    "STRUCT<account: STRING, currency: STRING, `role`: INT, link_type: INT, "
    "pay_order: INT, part: INT>"
)
_FEE = (
    "STRUCT<fee_id: BIGINT, `name`: STRING, fee_type: INT, `mode`: INT, base_code: INT, "
    f"period_code: INT, pct: {RATE}, amount: {MONEY}, currency: STRING>"
)
_ADDRESS = (
    "STRUCT<addr_type: INT, full_text: STRING, postcode: STRING, region: STRING, "
    "area: STRING, city: STRING, settlement_type: STRING, settlement: STRING, "
    "street: STRING, street_type: STRING, house: STRING, block: STRING, "
    "building: STRING, flat: STRING>"
)
_VALUATION = f"STRUCT<value_date: DATE, amount: {MONEY}>"
_ATTRIBUTE = (
    "STRUCT<attr_id: BIGINT, parent_attr_id: BIGINT, `name`: STRING, num: INT, "
    "`value`: STRING, value_date: DATE>"
)

SCHEMAS: dict[str, str] = {
    "agreements": (
        "agr_id BIGINT, agr_no STRING, client_id BIGINT, branch_id BIGINT, parent_id BIGINT, "
        "status INT, currency STRING, sign_date DATE, end_date DATE, close_date DATE, "
        "is_cession BOOLEAN, discount_type INT, index_code STRING, is_line BOOLEAN, "
        "line_type INT, purpose_group INT, portfolio_id BIGINT, is_other_accounts_pay BOOLEAN, "
        f"links ARRAY<{_LINK}>, fees ARRAY<{_FEE}>, updated_at TIMESTAMP"
    ),
    "borrowers": (
        "client_id BIGINT, `name` STRING, short_name STRING, flag INT, sex STRING, "
        "birthplace STRING, doc_type STRING, doc_series STRING, doc_number STRING, "
        "doc_date DATE, doc_issuer STRING, tax_no STRING, phone1 STRING, phone2 STRING, "
        f"phone3 STRING, fax STRING, addresses ARRAY<{_ADDRESS}>"
    ),
    "terms": (
        "agr_id BIGINT, term STRING, part INT, fee_id BIGINT, term_date DATE, "
        f"int_value INT, pct {RATE}, amount {MONEY}"
    ),
    "balance_moves": (
        "move_id BIGINT, agr_id BIGINT, part INT, balance_type INT, move_date DATE, "
        f"amount {MONEY}, loaded_at TIMESTAMP"
    ),
    "loan_events": (
        "event_id BIGINT, agr_id BIGINT, event_type INT, subtype INT, event_date DATE, "
        f"amount {MONEY}, trn_id BIGINT, trn_sub INT, loaded_at TIMESTAMP"
    ),
    "dues": (
        "due_id BIGINT, agr_id BIGINT, item STRING, fee_id BIGINT, row_type STRING, "
        f"due_date DATE, to_date DATE, accrued {MONEY}, total {MONEY}, paid {MONEY}"
    ),
    "overdue_history": (
        "agr_id BIGINT, part INT, kind STRING, fee_id BIGINT, start_date DATE, "
        f"state_date DATE, amount {MONEY}, is_acquired BOOLEAN"
    ),
    "account_balances": (
        f"account STRING, currency STRING, balance_date DATE, closing {MONEY}, "
        f"payment_position {MONEY}, client_id BIGINT, status STRING, is_excluded BOOLEAN"
    ),
    "postings": (
        "trn_id BIGINT, trn_sub INT, trn_date DATE, debit_account STRING, "
        "credit_account STRING, currency STRING, credit_currency STRING, "
        f"amount {MONEY}, purpose STRING, uin STRING, details STRING"
    ),
    "fx_rates": f"currency STRING, rate_date DATE, rate {RATE}",
    "collateral": (
        "collateral_id BIGINT, agr_id BIGINT, kind INT, type_id INT, type_name STRING, "
        "subtype_id INT, subtype_name STRING, parent_id BIGINT, pledger_id BIGINT, "
        "guarantor_client_id BIGINT, account STRING, account_status STRING, "
        f"description STRING, valuations ARRAY<{_VALUATION}>, "
        f"attributes ARRAY<{_ATTRIBUTE}>"
    ),
    "logons": (
        "entry_id BIGINT, ts TIMESTAMP, action STRING, username STRING, os_user STRING, "
        "host STRING, terminal STRING, returncode INT"
    ),
    "tranche_limits": f"agr_id BIGINT, part INT, amount {MONEY}",
    "certificate_requests": (
        "request_id BIGINT, agr_id BIGINT, business_date DATE, user_id BIGINT, signatory_id BIGINT"
    ),
    "users": (
        "user_id BIGINT, login STRING, full_name STRING, short_name STRING, phone STRING, `position` STRING, "
        "authority STRING, authority_date DATE, office_id BIGINT, office_name STRING, town STRING, address STRING"
    ),
    "print_texts": "code STRING, valid_from DATE, text STRING",
}


# Month partition column of each fact table, for tables stored partitioned by
# month (as the ingest jobs write them).
MONTH_COLUMNS = {"balance_moves": "move_month", "loan_events": "event_month", "postings": "trn_month"}


def latest_month(spark: SparkSession, root: str, name: str):
    """The latest month folder of a fact table stored by month, or None for a flat table."""
    month = MONTH_COLUMNS.get(name)
    path = table_path(root, name)
    if not month or _partition_columns(spark, path) != [month]:
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{month}="
    values = [
        st.getPath().getName()[len(prefix):]
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    ]
    return max(dt.date.fromisoformat(v) for v in values) if values else None


def _partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Names of the ``column=value`` folders directly under ``path``; empty for a file.

    One listing of the table's top folder through Hadoop's file system, so it
    works for any storage Spark reads.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or fs.getFileStatus(hpath).isFile():
        return []
    names = set()
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and "=" in name and not name.startswith(("_", ".")):
            names.add(name.split("=", 1)[0])
    return sorted(names)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a parquet file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract with its declared schema.

    A fact table stored partitioned by month (a folder of ``move_month=...``
    sub-folders, as the ingest jobs write it) is read with its month column
    too, and the operators' date filters then also filter that column, so
    Spark skips whole months.
    """
    path = table_path(root, name)
    schema = SCHEMAS[name]
    month = MONTH_COLUMNS.get(name)
    if month and _partition_columns(spark, path) == [month]:
        schema = f"{schema}, {month} DATE"
    declared = spark.read.schema(schema).parquet(path)
    check_columns(name, spark.read.parquet(path).schema, declared.schema)
    return declared


def check_columns(name: str, stored: StructType, declared: StructType) -> None:
    """Fail when a declared column is missing from the stored table or has another type there.

    Extra columns are allowed, and instants may be stored with or without a time zone.
    """
    types = {f.name: _type_text(f) for f in stored}
    wrong = [f"{f.name} {types.get(f.name, 'missing')}" for f in declared if types.get(f.name) != _type_text(f)]
    if wrong:
        raise ValueError(f"table {name} differs from its declared columns: {', '.join(wrong)}")


def _type_text(field: StructField) -> str:
    return field.dataType.simpleString().replace("timestamp_ntz", "timestamp")


class LoanBook:
    """Lazy accessor for the extracts stored under one folder.

    Attribute access (``book.agreements``) returns the table as a DataFrame
    read with its declared schema; nothing is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            # One listing of the table folder per book, however often a report reads it.
            tables = self.__dict__.setdefault("_tables", {})
            if name not in tables:
                tables[name] = read_table(self.spark, self.root, name)
            return tables[name]
        raise AttributeError(name)
