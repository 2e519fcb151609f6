"""Fixed schemas of the raw export feeds and the typed ledger tables.

Raw feeds are read with these all-text schemas and never with type inference:
every business column is a nullable string exactly as the export delivered it.
Money is exact decimal throughout; it is never summed as a double.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Typed money: 14 integer digits and 6 decimals. Six decimals keep a
# comma-decimal text such as "1,234" (1.234) exact.
MONEY = T.DecimalType(20, 6)
# Money after aggregation: sums of MONEY widen to the 38-digit maximum.
MONEY_SUM = T.DecimalType(38, 6)

LEDGER_TEXT_COLUMNS = ["date", "transaction_id", "description", "category", "type", "amount", "balance"]
PAYROLL_TEXT_COLUMNS = ["pay_date", "employee_id", "employee_name", "role", "type", "amount", "account"]
PAY_COMPONENTS = [
    "gross_pay",
    "federal_tax",
    "provincial_tax",
    "cpp",
    "ei",
    "other_deductions",
    "net_pay",
    "employer_cpp",
    "employer_ei",
    "tips",
    "travel_reimbursement",
]
PAYROLL_DETAIL_TEXT_COLUMNS = ["employee_id", "employee_name", "role", "pay_date", *PAY_COMPONENTS]

# Delivery columns carried by every landed feed.
EXPORT_COLUMNS = ["export_file", "exported_at"]

# Feed name -> (text columns, date column, money columns, record id column).
FEEDS = {
    "bank_main_raw": (LEDGER_TEXT_COLUMNS, "date", ["amount", "balance"], "transaction_id"),
    "bank_secondary_raw": (LEDGER_TEXT_COLUMNS, "date", ["amount", "balance"], "transaction_id"),
    "card_raw": (LEDGER_TEXT_COLUMNS, "date", ["amount", "balance"], "transaction_id"),
    "payroll_raw": (PAYROLL_TEXT_COLUMNS, "pay_date", ["amount"], "employee_id"),
    "payroll_detail_raw": (PAYROLL_DETAIL_TEXT_COLUMNS, "pay_date", PAY_COMPONENTS, "employee_id"),
}
# Ledger exports of further accounts of the business, which the fact leaves out.
OTHER_ACCOUNT_FEEDS = ["bank_savings_raw", "card_second_raw"]
PAYMENT_FEEDS = ["bank_main_raw", "bank_secondary_raw", "card_raw", "payroll_raw"]


def text_schema(columns: list[str]) -> T.StructType:
    """All-string schema for a CSV export with the given columns in order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def landed_schema(feed: str) -> T.StructType:
    """Schema of a landed feed table: the export's text columns plus delivery columns."""
    columns = LEDGER_TEXT_COLUMNS if feed in OTHER_ACCOUNT_FEEDS else FEEDS[feed][0]
    return T.StructType(
        text_schema(columns).fields
        + [
            T.StructField("export_file", T.StringType(), True),
            T.StructField("exported_at", T.TimestampType(), True),
        ]
    )


LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("txn_date", T.DateType(), True),
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("amount", MONEY, True),
        T.StructField("balance", MONEY, True),
    ]
)
FACT_COLUMNS = ["txn_date", "transaction_id", "description", "category", "type", "amount", "balance", "source"]
FACT_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("source", T.StringType(), True)])

PAYROLL_SCHEMA = T.StructType(
    [
        T.StructField("pay_date", T.DateType(), True),
        T.StructField("employee_id", T.StringType(), True),
        T.StructField("employee_name", T.StringType(), True),
        T.StructField("role", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("amount", MONEY, True),
        T.StructField("account", T.StringType(), True),
    ]
)
PAYROLL_DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.StringType(), True),
        T.StructField("employee_name", T.StringType(), True),
        T.StructField("role", T.StringType(), True),
        T.StructField("pay_date", T.DateType(), True),
    ]
    + [T.StructField(c, MONEY, True) for c in PAY_COMPONENTS]
)
