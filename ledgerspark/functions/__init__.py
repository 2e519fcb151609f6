"""Column-level rules shared by the operators: text parsing and labels."""

from ledgerspark.functions.parsing import (
    date_status,
    money_status,
    money_text,
    parse_date,
    parse_money,
    try_parse_date,
    try_parse_money,
    well_shaped_date,
)

UNCATEGORIZED = "(Uncategorized)"

__all__ = [
    "UNCATEGORIZED",
    "date_status",
    "money_status",
    "money_text",
    "parse_date",
    "parse_money",
    "try_parse_date",
    "try_parse_money",
    "well_shaped_date",
]
