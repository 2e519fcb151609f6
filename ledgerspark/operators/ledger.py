"""Combine typed feeds into one signed transaction fact.

Inflows are positive and outflows negative, and signs are decided here only.
The fact is a bag union of narrow projections: nothing is deduplicated or
matched, so it costs no shuffle and Catalyst can push a date filter or a
source filter into every branch's scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import UNCATEGORIZED
from ledgerspark.schemas import FACT_COLUMNS, MONEY

# Account labels of the two checking accounts, in union order.
BANK_ACCOUNTS = {"bank_main_raw": "Main", "bank_secondary_raw": "Secondary"}
# Bank entry types, lower-cased and untrimmed, whose amount is negated.
OUTFLOW_TYPES = ["debit", "withdrawal", "payment", "expense"]
CARD_SOURCE = "CreditCard"
PAYROLL_SOURCE = "Payroll"
PAYROLL_CATEGORY = "Payroll"
BANK_SOURCES = ["Main", "Secondary"]


def union_accounts(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Bag union of typed checking accounts, each row tagged with its account_source label."""
    tagged = [df.withColumn("account_source", F.lit(label)) for label, df in ledgers.items()]
    result = tagged[0]
    for df in tagged[1:]:
        result = result.unionByName(df)
    return result


def bank_signed_amount(amount: str = "amount", entry_type: str = "type", outflow_types: list[str] | None = None) -> F.Column:
    """The bank sign rule: the amount negated when the lower-cased type is an outflow type."""
    a = F.col(amount)
    return F.when(F.lower(entry_type).isin(outflow_types or OUTFLOW_TYPES), -a).otherwise(a).cast(MONEY)


def card_signed_amount(amount: str = "amount") -> F.Column:
    """The card and payroll sign rule: every amount is an outflow."""
    return (-F.abs(F.col(amount))).cast(MONEY)


def sign_bank(bank: DataFrame, outflow_types: list[str] | None = None) -> DataFrame:
    """Negate the amount when the lower-cased type is an outflow type; account_source becomes source.

    The rule negates rather than forcing a sign: a debit exported as -25 turns
    into +25, and a padded, unknown or NULL type keeps its amount.
    """
    return bank.select(
        "txn_date",
        "transaction_id",
        "description",
        "category",
        "type",
        bank_signed_amount("amount", "type", outflow_types).alias("amount"),
        "balance",
        F.col("account_source").alias("source"),
    )


def sign_card(card: DataFrame) -> DataFrame:
    """Every card amount is an outflow, whatever its type: refunds and payments included."""
    return card.select(
        "txn_date",
        "transaction_id",
        "description",
        "category",
        "type",
        card_signed_amount().alias("amount"),
        "balance",
        F.lit(CARD_SOURCE).alias("source"),
    )


def payroll_as_transactions(payroll: DataFrame) -> DataFrame:
    """Payroll payments as fact rows: the employee id is the transaction id, amounts are outflows.

    The description is ``name | role`` and is NULL when either part is NULL; the
    paying account is dropped and the balance is NULL.
    """
    return payroll.select(
        F.col("pay_date").alias("txn_date"),
        F.col("employee_id").alias("transaction_id"),
        F.concat("employee_name", F.lit(" | "), "role").alias("description"),
        F.lit(PAYROLL_CATEGORY).alias("category"),
        "type",
        card_signed_amount().alias("amount"),
        F.lit(None).cast(MONEY).alias("balance"),
        F.lit(PAYROLL_SOURCE).alias("source"),
    )


def cash_transactions(bank: DataFrame, card: DataFrame, payroll: DataFrame) -> DataFrame:
    """The fact: signed bank rows, card rows and payroll payments, as a bag union."""
    return (
        sign_bank(bank)
        .unionByName(sign_card(card))
        .unionByName(payroll_as_transactions(payroll))
        .select(*FACT_COLUMNS)
    )


def bank_movements(fact: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """txn_date and signed amount of the checking-account rows of the fact."""
    return fact.filter(F.col("source").isin(sources or BANK_SOURCES)).select("txn_date", "amount")


def category_label(category: str = "category", label: str = UNCATEGORIZED) -> F.Column:
    """NULL or empty category becomes the label; anything else stays exactly as it is."""
    return F.coalesce(F.nullif(F.col(category), F.lit("")), F.lit(label))


def label_categories(fact: DataFrame, label: str = UNCATEGORIZED) -> DataFrame:
    """The fact with a missing category labelled."""
    return fact.withColumn("category", category_label("category", label))
