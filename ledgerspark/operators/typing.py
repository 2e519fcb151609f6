"""Type the raw feeds: dates by rule D, money by rule M, text untouched.

Each function is one narrow projection over its feed: no row is dropped,
repeated rows stay, and delivery columns are dropped. ``strict=True`` makes the
first rejected value fail the job when the column is evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.functions.parsing import parse_date, parse_money
from ledgerspark.schemas import PAY_COMPONENTS


def normalize_dates(df: DataFrame, cols: list[str], strict: bool = True) -> DataFrame:
    """Replace each named text column by its rule-D date."""
    return df.withColumns({c: parse_date(c, strict, c) for c in cols})


def normalize_amounts(df: DataFrame, cols: list[str], strict: bool = True) -> DataFrame:
    """Replace each named text column by its rule-M money value."""
    return df.withColumns({c: parse_money(c, strict, c) for c in cols})


def typed_bank_ledger(raw: DataFrame, strict: bool = True) -> DataFrame:
    """A checking or card export typed: ``date`` becomes ``txn_date``, amount and balance money."""
    return raw.select(
        parse_date("date", strict, "date").alias("txn_date"),
        "transaction_id",
        "description",
        "category",
        "type",
        parse_money("amount", strict, "amount").alias("amount"),
        parse_money("balance", strict, "balance").alias("balance"),
    )


def typed_card_ledger(raw: DataFrame, strict: bool = True) -> DataFrame:
    """The card export typed exactly as a checking account; signs stay as exported."""
    return typed_bank_ledger(raw, strict)


def typed_payroll(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Payroll payments typed: pay_date and amount; employee fields, type and account kept."""
    return raw.select(
        parse_date("pay_date", strict, "pay_date").alias("pay_date"),
        "employee_id",
        "employee_name",
        "role",
        "type",
        parse_money("amount", strict, "amount").alias("amount"),
        "account",
    )


def typed_payroll_detail(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Pay slips typed: pay_date and all eleven components, none recomputed from the others."""
    return raw.select(
        "employee_id",
        "employee_name",
        "role",
        parse_date("pay_date", strict, "pay_date").alias("pay_date"),
        *[parse_money(c, strict, c).alias(c) for c in PAY_COMPONENTS],
    )


def typed_feed(feed: str, raw: DataFrame, strict: bool = True) -> DataFrame:
    """The typing rule for a landed feed, by feed name."""
    if feed in ("bank_main_raw", "bank_secondary_raw", "card_raw"):
        return typed_bank_ledger(raw, strict)
    if feed == "payroll_raw":
        return typed_payroll(raw, strict)
    if feed == "payroll_detail_raw":
        return typed_payroll_detail(raw, strict)
    raise ValueError(f"unknown feed {feed!r}")


def drop_export_columns(df: DataFrame) -> DataFrame:
    return df.drop("export_file", "exported_at")


__all__ = [
    "drop_export_columns",
    "normalize_amounts",
    "normalize_dates",
    "typed_bank_ledger",
    "typed_card_ledger",
    "typed_feed",
    "typed_payroll",
    "typed_payroll_detail",
]
