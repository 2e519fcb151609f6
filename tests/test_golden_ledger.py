"""A small made-up ledger with known results, loaded from CSV files: the fact, every view and every measure.

It holds both date shapes and an unknown one, every outflow type, a debit that is
already negative, a padded type, missing amounts, categories and roles, both halves
of a transfer, a duplicate, a refund, and pay slips outside the calendar.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerspark.operators import measures as M
from ledgerspark.operators.balance_breaks import statement_balance_breaks

LEDGER = "date,transaction_id,description,category,type,amount,balance\n"
FILES = {
    "bank_main_raw": LEDGER
    + """30.01.2024,b1,Till,Sales,Credit,"1'200,50","6'200,50"
2024-01-31,b2,"Rent, unit ""A""\",Rent,DEBIT,400,5800.50
2024-01-31,b3,Signed debit,Supplies,Debit,-25,
01/31/2024,b4,Unknown date,Supplies,Payment,10,
2024-03-01,b5,To savings,Transfer,Withdrawal,100,
2024-03-02,b6,Fee,"",expense,"1,234",
2024-03-02,b7,Padded type,Sales," debit",7,
2024-03-02,b8,No amount,Sales,Credit,"",
""",
    "bank_secondary_raw": LEDGER + "01.03.2024,s1,From main,Transfer,,100,100\n",
    "card_raw": LEDGER
    + """2024-01-31,c1,Paper,Supplies,Debit,60,60
2024-01-31,c1,Paper,Supplies,Debit,60,60
2024-03-02,c2,Refund,,Credit,-15,45
""",
    "payroll_raw": """pay_date,employee_id,employee_name,role,type,amount,account
31.01.2024,e1,Ada,Clerk,Salary,300,Main
2024-03-03,e1,Ada,Clerk,Salary,-300,Main
2024-03-03,e2,Kim,,Contract,"50,25",Main
""",
    "payroll_detail_raw": """Employee_ID,employee_name,role,pay_date,gross_pay,federal_tax,provincial_tax,cpp,ei,other_deductions,net_pay,employer_cpp,employer_ei,tips,travel_reimbursement
e1,Ada,Clerk,31.01.2024,400,50,20,20,10,0,300,20,14,,
e1,Ada,Clerk,2024-03-03,400,50,20,20,10,0,300,20,14,"12,5",
e2,Kim,,2024-03-03,"50,25",,,,,,"50,25",,,,8
e3,Noor,Manager,2024-05-15,1'000,150,60,50,15,25,700,50,21,,
""",
}
JANUARY, FEBRUARY, MARCH, MAY = (dt.date(2024, month, 1) for month in (1, 2, 3, 5))


def _rows(df) -> set[tuple]:
    return {tuple(v if v is None or isinstance(v, (str, dt.date)) else float(v) for v in row) for row in df.collect()}


MEASURES = {
    M.total_revenue: (1332.5, 7),
    M.total_expenses: (1286.484, 16.234),
    M.net_income: (46.016, -9.234),
    M.net_income_margin: (0.034534, -1.319143),
    M.cash_balance: (831.266, 831.266),
    M.runway_months: (1.781982, 7.151660),
    M.total_payroll_net: (650.25, 350.25),
    M.total_payroll_gross: (850.25, 450.25),
    M.employer_contributions: (68, 34),
    M.employees: (2, 0),
}


def test_balance_breaks(spark):
    columns = "date string, transaction_id string, description string, category string, type string, amount string, balance string, export_file string, exported_at timestamp"
    times = [dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2)]
    rows = [("b1", "100", "100", 0), ("b2", "50", "150", 0), ("b3", "10", None, 0), ("b4", "5", "175", 0), ("b4", "5", "170", 1), (None, "9", "1", 0)]
    main = spark.createDataFrame([("2024-01-31", i, "x", "y", "Credit", amount, balance, "f", times[t]) for i, amount, balance, t in rows], columns)
    none = main.where("false")
    breaks = statement_balance_breaks({"bank_main_raw": main, "bank_secondary_raw": none, "card_raw": none})
    assert _rows(breaks) == {("Main", "b2", "b4", dt.date(2024, 1, 31), 20, 15, 5)}
