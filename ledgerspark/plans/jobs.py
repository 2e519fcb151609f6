"""Named jobs: each reads the landed feeds in ``feeds_dir`` and returns one result DataFrame.

Every job takes ``(spark, feeds_dir)`` plus optional parameters. Report jobs
take a date selection ``start``/``end`` (inclusive); the defaults are the
sample selection used by the report pages, 2024-03-15 to 2024-09-30. Typed
jobs read rejected values as NULL unless ``strict=True``, which fails the job
on the first rejected value; the rejected cells are written to a quarantine
table either way.

Jobs that publish write under ``shared_dir(spark)``, the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import measures as M
from ledgerspark.operators import balance_breaks, corrections, counterparties, demo, forecast, headcount, levels, quality, reconciliation, recurring, reports
from ledgerspark.operators import restatement, statements, suggestions, variants, year_end
from ledgerspark.operators import ledger as L
from ledgerspark.operators.selection import Period, bridge_selection as _bridge, slice_daily as _slice_daily
from ledgerspark.operators.selection import slice_monthly as _slice_monthly
from ledgerspark.operators.typing import typed_feed
from ledgerspark.plans.model import LedgerModel
from ledgerspark.schemas import PAYMENT_FEEDS
from ledgerspark.session import shared_dir, stored
from ledgerspark.sinks import tables as sinks
from ledgerspark.sources.feeds import read_feeds

# The sample report selection: mid-month start, month-end end.
DEFAULT_START = dt.date(2024, 3, 15)
DEFAULT_END = dt.date(2024, 9, 30)
# Sample selections of separate days and of whole months.
SAMPLE_DAYS = (dt.date(2024, 2, 29), dt.date(2024, 7, 1), dt.date(2024, 7, 15), dt.date(2024, 12, 24))
SAMPLE_MONTHS = (dt.date(2023, 12, 1), dt.date(2024, 12, 1))
ANALYTICS = "analytics"


def _model(spark: SparkSession, feeds_dir: str, feeds: list[str] | None = None, strict: bool = False) -> LedgerModel:
    return LedgerModel(read_feeds(spark, feeds_dir, feeds or PAYMENT_FEEDS), strict=strict)


def _full_model(spark: SparkSession, feeds_dir: str, strict: bool = False) -> LedgerModel:
    return LedgerModel(read_feeds(spark, feeds_dir), strict=strict)


def _period(start, end) -> Period:
    return Period(start, end)


def _table_folder(spark: SparkSession, database: str, name: str) -> str:
    return f"{shared_dir(spark)}/{database}/{name}"


def _store(df: DataFrame, name: str, database: str = ANALYTICS) -> DataFrame:
    return sinks.replace_table(df, f"{database}.{name}", _table_folder(df.sparkSession, database, name))


# --- Typed tables ---------------------------------------------------------------


def _typed_job(spark: SparkSession, feeds_dir: str, feed: str, table: str, strict: bool) -> DataFrame:
    feeds = read_feeds(spark, feeds_dir, [feed])
    rejected = _store(quality.quarantine_rejected_values(feeds), f"quarantine_{table}")
    if strict and rejected.limit(1).count() > 0:
        raise ValueError(f"{feed} has rejected values; see table {ANALYTICS}.quarantine_{table}")
    return _store(typed_feed(feed, feeds[feed], strict=False), table)


def typed_bank_main(spark: SparkSession, feeds_dir: str, strict: bool = False) -> DataFrame:
    """The main checking account typed and stored as ``analytics.bank_main``."""
    return _typed_job(spark, feeds_dir, "bank_main_raw", "bank_main", strict)


def typed_bank_secondary(spark: SparkSession, feeds_dir: str, strict: bool = False) -> DataFrame:
    """The secondary checking account typed and stored as ``analytics.bank_secondary``."""
    return _typed_job(spark, feeds_dir, "bank_secondary_raw", "bank_secondary", strict)


def typed_card(spark: SparkSession, feeds_dir: str, strict: bool = False) -> DataFrame:
    """The card account typed and stored as ``analytics.card``; signs stay as exported."""
    return _typed_job(spark, feeds_dir, "card_raw", "card", strict)


def typed_payroll(spark: SparkSession, feeds_dir: str, strict: bool = False) -> DataFrame:
    """Payroll payments typed and stored as ``analytics.payroll``."""
    return _typed_job(spark, feeds_dir, "payroll_raw", "payroll", strict)


def typed_payroll_detail(spark: SparkSession, feeds_dir: str, strict: bool = False) -> DataFrame:
    """Pay slips typed and stored as ``analytics.payroll_detail``."""
    return _typed_job(spark, feeds_dir, "payroll_detail_raw", "payroll_detail", strict)


def typed_bank_accounts(spark: SparkSession, feeds_dir: str, strict: bool = False) -> DataFrame:
    """Both checking accounts typed, tagged Main / Secondary, stored as ``analytics.bank``."""
    feeds = read_feeds(spark, feeds_dir, ["bank_main_raw", "bank_secondary_raw"])
    rejected = _store(quality.quarantine_rejected_values(feeds), "quarantine_bank")
    if strict and rejected.limit(1).count() > 0:
        raise ValueError(f"bank feeds have rejected values; see table {ANALYTICS}.quarantine_bank")
    model = LedgerModel(feeds)
    return _store(model.bank, "bank")


# --- Text profiles and data quality ------------------------------------------------


def normalize_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every distinct date text of the five feeds with its parsed date, status and row count."""
    return quality.date_text_profile(read_feeds(spark, feeds_dir))


def normalize_amounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every distinct money text of all money columns with its parsed value, status and cell count."""
    return quality.money_text_profile(read_feeds(spark, feeds_dir))


def feed_validation_report(spark: SparkSession, feeds_dir: str, strict: bool = False) -> DataFrame:
    """Per feed and typed column: rows, ok, missing, unparsed and rejected counts; ``strict`` fails on rejections."""
    report = quality.feed_validation_report(read_feeds(spark, feeds_dir))
    return quality.assert_no_rejections(report) if strict else report


def quarantine_rejected_values(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every rejected date or money cell with its record id and delivery, stored as ``analytics.quarantine``."""
    return _store(quality.quarantine_rejected_values(read_feeds(spark, feeds_dir)), "quarantine")


def duplicate_export_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact rows that occur more than once with identical values, with their number of copies."""
    return quality.duplicate_export_rows(_model(spark, feeds_dir).fact)


def late_export_rows(spark: SparkSession, feeds_dir: str, lag_days: int = 14) -> DataFrame:
    """Per feed and delivery month: rows delivered more than ``lag_days`` after their date."""
    return quality.late_export_rows(read_feeds(spark, feeds_dir), lag_days)


def corrected_transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bank and card transactions at their newest delivered version, one row per id and account.

    Beside the fact, which counts every delivered version, this keeps the amount
    of the latest delivery of each id, with the number of versions and whether
    the amount was corrected. Rows without an id are kept once each.
    """
    feeds = read_feeds(spark, feeds_dir, list(corrections.LEDGER_SOURCES))
    return corrections.newest_versions(corrections.delivered_ledger_rows(feeds))


def category_variants(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact categories grouped by case and surrounding spaces: (category_key, category, rows, variants, canonical)."""
    fact = _model(spark, feeds_dir).fact
    return variants.label_variants(fact, "category", variants.category_key(F.col("category")), "category_key")


def description_variants(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact descriptions grouped by Unicode normalization and case: (description_key, description, rows, variants, canonical)."""
    fact = _model(spark, feeds_dir).fact
    return variants.label_variants(
        fact, "description", variants.description_key(F.col("description")), "description_key"
    )


def payroll_feed_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Payments against pay slips per employee and pay date, with the side that is missing.

    (employee_id, pay_date, payments, paid, slips, slip_net, status), status
    being matched, payment_only or slip_only.
    """
    model = _full_model(spark, feeds_dir)
    return reconciliation.payroll_feeds(model.payroll, model.payroll_detail)


def recurring_outflows(
    spark: SparkSession,
    feeds_dir: str,
    min_months: int = recurring.MIN_MONTHS,
    min_coverage: float = recurring.MIN_COVERAGE,
) -> DataFrame:
    """Per fact description: months paid, span, coverage, total and monthly average, and whether it recurs.

    Recurring descriptions (paid in at least ``min_months`` months and in at
    least ``min_coverage`` of the months of their span) are the fixed costs
    behind the burn.
    """
    return recurring.recurring_outflows(_model(spark, feeds_dir).fact, min_months, min_coverage)


def fixed_variable_burn(
    spark: SparkSession,
    feeds_dir: str,
    min_months: int = recurring.MIN_MONTHS,
    min_coverage: float = recurring.MIN_COVERAGE,
) -> DataFrame:
    """Per month: outflows to recurring descriptions (fixed), to all others (variable), total and fixed share."""
    return recurring.fixed_variable_burn(_model(spark, feeds_dir).fact, min_months, min_coverage)


def pay_slip_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every pay slip tested against gross pay - deductions = net pay.

    Status balanced, unbalanced, recoverable (one term missing; its name and
    the value that balances the slip are given) or incomplete. Reads only the
    pay-slip feed.
    """
    model = _model(spark, feeds_dir, ["payroll_detail_raw"])
    return reconciliation.pay_slip_check(model.payroll_detail)


# --- Fact and signing ---------------------------------------------------------


def cash_transactions_fact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The signed transaction fact over bank, card and payroll payments; published as view ``fact``."""
    fact = _model(spark, feeds_dir).fact
    fact.createOrReplaceTempView("fact")
    return fact


def sign_bank(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Both checking accounts with the bank sign rule applied."""
    model = _model(spark, feeds_dir, ["bank_main_raw", "bank_secondary_raw"])
    return L.sign_bank(model.bank)


def sign_card(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Card rows with every amount as an outflow."""
    return L.sign_card(_model(spark, feeds_dir, ["card_raw"]).card)


def payroll_as_transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Payroll payments reshaped as outflow transactions of the fact."""
    return L.payroll_as_transactions(_model(spark, feeds_dir, ["payroll_raw"]).payroll)


def bank_movements(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """txn_date and signed amount of every checking-account row of the fact."""
    model = _model(spark, feeds_dir, ["bank_main_raw", "bank_secondary_raw"])
    return L.bank_movements(L.sign_bank(model.bank))


def label_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The fact with NULL or empty categories labelled '(Uncategorized)'."""
    return L.label_categories(_model(spark, feeds_dir).fact)


def transaction_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load check: the number of fact rows."""
    return statements.transaction_count(_model(spark, feeds_dir).fact)


# --- Calendar -----------------------------------------------------------------


def date_bounds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """(dmin, dmax): the span of dated bank, card and payroll payments."""
    return _model(spark, feeds_dir).bounds


def calendar_dim(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The gap-free daily calendar, stored as ``analytics.calendar``."""
    return _store(_model(spark, feeds_dir).calendar, "calendar")


def months_dim(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The month dimension: every month start of the calendar."""
    return _model(spark, feeds_dir).months


def calendar_fill(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every calendar day with its fact row count and net amount, idle days padded."""
    model = _model(spark, feeds_dir)
    daily = model.daily
    return statements.calendar_fill(model.calendar, daily)


# --- Report views -------------------------------------------------------------


def _view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def monthly_pnl(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue, expenses and net income per calendar month; published as view ``monthly_pnl``."""
    return _view(_model(spark, feeds_dir).monthly_pnl, "monthly_pnl")


def monthly_cashflow(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Net cash flow per transaction month; published as view ``monthly_cashflow``."""
    return _view(_model(spark, feeds_dir).monthly_cashflow, "monthly_cashflow")


def monthly_payroll(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The eleven pay-slip components per pay month; published as view ``monthly_payroll``."""
    return _view(_model(spark, feeds_dir, ["payroll_detail_raw"]).monthly_payroll, "monthly_payroll")


def daily_bank_net(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Net checking-account movement for every calendar day."""
    return _model(spark, feeds_dir).daily_bank_net


def daily_cash_balance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Running bank cash balance per calendar day; published as view ``daily_cash_balance``."""
    return _view(_model(spark, feeds_dir).daily_cash_balance, "daily_cash_balance")


def expense_by_category_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Outflows per month and labelled category; published as view ``expense_by_category_month``."""
    return _view(_model(spark, feeds_dir).expense_by_category_month, "expense_by_category_month")


def report_order(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The category view numbered in report order."""
    return statements.report_order(stored(_model(spark, feeds_dir).expense_by_category_month))


def pnl_preview(spark: SparkSession, feeds_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` months of the P&L."""
    return statements.preview(_model(spark, feeds_dir).monthly_pnl, n)


# --- Selections ---------------------------------------------------------------


def slice_daily(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Fact rows dated on the selected days."""
    return _slice_daily(_model(spark, feeds_dir).fact, _period(start, end))


def slice_monthly(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Monthly payroll rows of the months the selection touches."""
    model = _full_model(spark, feeds_dir)
    return _slice_monthly(model.monthly_payroll, M.months_of(model, _period(start, end)))


def bridge_selection(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every day of the months the selection touches, flagged when the day itself is selected."""
    model = _model(spark, feeds_dir)
    return _bridge(model.calendar, model.bounds, _period(start, end))


# --- Measures -----------------------------------------------------------------


def total_revenue(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Fact inflows on the selected days."""
    return M.total_revenue(_model(spark, feeds_dir), _period(start, end))


def total_expenses(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Fact outflows on the selected days, as a positive number."""
    return M.total_expenses(_model(spark, feeds_dir), _period(start, end))


def net_income(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Signed sum of fact amounts on the selected days."""
    return M.net_income(_model(spark, feeds_dir), _period(start, end))


def net_income_margin(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Net income as a fraction of revenue over the selected days."""
    return M.net_income_margin(_model(spark, feeds_dir), _period(start, end))


def revenue_yoy(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue of the selection against the same range twelve months earlier."""
    return M.revenue_yoy(_model(spark, feeds_dir), _period(start, end))


def burn_mtd(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Month-to-date gross outflow for each selected day."""
    return M.burn_mtd(_model(spark, feeds_dir), _period(start, end))


def cash_balance(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The running bank balance on the last selected day."""
    return M.cash_balance(_model(spark, feeds_dir), _period(start, end))


def runway_months(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Cash balance over month-to-date burn on the last selected day."""
    return M.runway_months(_model(spark, feeds_dir), _period(start, end))


def monthly_revenue(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """P&L revenue of each selected month."""
    return M.monthly_revenue(_model(spark, feeds_dir), _period(start, end))


def monthly_expenses(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """P&L expenses of each selected month."""
    return M.monthly_expenses(_model(spark, feeds_dir), _period(start, end))


def monthly_net_income(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """P&L net income of each selected month, NULL kept."""
    return M.monthly_net_income(_model(spark, feeds_dir), _period(start, end))


def net_cash_flow_monthly(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Cash-flow rows of the selected months."""
    return M.net_cash_flow_monthly(_model(spark, feeds_dir), _period(start, end))


def category_expenses(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Expenses per labelled category over the selected months."""
    return M.category_expenses(_model(spark, feeds_dir), _period(start, end))


def total_payroll_net(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Pay-slip net pay over the selected months."""
    return M.total_payroll_net(_full_model(spark, feeds_dir), _period(start, end))


def total_payroll_gross(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Pay-slip gross pay over the selected months."""
    return M.total_payroll_gross(_full_model(spark, feeds_dir), _period(start, end))


def employer_contributions(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Employer pension and insurance contributions over the selected months."""
    return M.employer_contributions(_full_model(spark, feeds_dir), _period(start, end))


def payroll_pct_revenue(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Net payroll as a share of revenue over the selected whole months."""
    return M.payroll_pct_revenue(_full_model(spark, feeds_dir), _period(start, end))


def payroll_yoy(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Net payroll of the selected months against the same months a year earlier."""
    return M.payroll_yoy(_full_model(spark, feeds_dir), _period(start, end))


def employees(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct employees paid on the selected days."""
    return M.employees(_model(spark, feeds_dir), _period(start, end))


def approx_employees_monthly(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated headcount of every calendar month from one sketch pass."""
    return M.approx_employees_monthly(_model(spark, feeds_dir))


# --- Closing the books ---------------------------------------------------------


def annual_tax_slips(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pay, taxes and contributions per employee and year.

    Slips without an employee or a date are listed in ``analytics.unassigned_pay_slips``.
    """
    slips = _full_model(spark, feeds_dir).payroll_detail
    _store(year_end.unassigned_slips(slips), "unassigned_pay_slips")
    return year_end.annual_tax_slips(slips)


def restated_months(spark: SparkSession, feeds_dir: str, close_days: int = 10) -> DataFrame:
    """Revenue and expenses per month when its books closed and now."""
    return restatement.restated_months(read_feeds(spark, feeds_dir, PAYMENT_FEEDS), close_days)


def statement_balance_breaks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Where an exported running balance doesn't follow from the booked amounts."""
    return balance_breaks.statement_balance_breaks(read_feeds(spark, feeds_dir, PAYMENT_FEEDS))


def suggest_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A category for every description that has bank or card rows without one."""
    return suggestions.suggest_categories(_model(spark, feeds_dir).fact.where(F.col("source") != L.PAYROLL_SOURCE))


def cash_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The bank balance of the next six months, and forecasts of the last 24 beside what happened."""
    return forecast.cash_forecast(_model(spark, feeds_dir).daily_bank_net)


def spending_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Months in which a category's spending moved to a new level."""
    model = _model(spark, feeds_dir)
    return levels.spending_changes(model.fact, model.months)


def counterparty_clusters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every bank and card description with its merchant; spending per merchant goes to ``analytics.counterparty_outflow``."""
    clusters = stored(counterparties.counterparty_clusters(_model(spark, feeds_dir).fact.where(F.col("source") != L.PAYROLL_SOURCE)))
    _store(clusters.groupBy("counterparty").agg(F.sum("rows").alias("rows"), F.sum("outflow").cast("decimal(38,6)").alias("outflow")), "counterparty_outflow")
    return clusters


def headcount_any_range(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated employees and merchants for each pair of months, from summaries per day.

    The summaries are stored as ``analytics.daily_headcount``; ``headcount.headcount``
    answers any other range of days from them.
    """
    model = _model(spark, feeds_dir)
    summaries = _store(headcount.daily_summaries(model.fact), "daily_headcount")
    return headcount.headcount_of_month_ranges(summaries, model.months)


# --- Report pages -------------------------------------------------------------


def overview_kpis(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The overview page's key figures in one row."""
    return reports.overview_kpis(_model(spark, feeds_dir), _period(start, end))


def inflow_outflow_split(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Inflows and outflows per month over the selected days."""
    return reports.inflow_outflow_split(_model(spark, feeds_dir), _period(start, end))


def top_outflows(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    """The n largest single outflows of the selected days."""
    return reports.top_outflows(_model(spark, feeds_dir), _period(start, end), n)


def top_expense_categories(
    spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END, n: int = 10
) -> DataFrame:
    """The n categories with the largest expenses over the selected months."""
    return reports.top_expense_categories(_model(spark, feeds_dir), _period(start, end), n)


def expense_mom_waterfall(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Month-over-month change of expenses for the selected months."""
    return reports.expense_mom_waterfall(_model(spark, feeds_dir), _period(start, end))


def expense_transactions(
    spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END, categories: list[str] | None = None
) -> DataFrame:
    """Outflow detail rows of the selected days, optionally for some category labels only."""
    return reports.expense_transactions(_model(spark, feeds_dir), _period(start, end), categories)


def payroll_summary(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per selected month: pay, taxes, contributions, travel, share of revenue and headcount."""
    return reports.payroll_summary(_full_model(spark, feeds_dir), _period(start, end))


def payroll_ratios_by_basis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Payroll on net and on gross pay per month: share of revenue and change from a year earlier."""
    return M.payroll_ratios_by_basis(_full_model(spark, feeds_dir))


def chosen_days_and_months(spark: SparkSession, feeds_dir: str, days=SAMPLE_DAYS, months=SAMPLE_MONTHS) -> DataFrame:
    """Report figures for separate days and for whole months, chosen freely."""
    return reports.chosen_days_and_months(_full_model(spark, feeds_dir), list(days), list(months))


def report_by_selection(spark: SparkSession, feeds_dir: str, selections: DataFrame | None = None) -> DataFrame:
    """Key figures of many sets of days (selection, date); by default all years, quarters, months, weekends and Decembers."""
    model = _stored_model(spark, feeds_dir)
    return reports.report_by_selection(model, reports.calendar_selections(model.calendar) if selections is None else selections)


def report_page_datasets(model: LedgerModel, period: Period) -> dict[str, DataFrame]:
    """Every dataset behind the four report pages for one selection."""
    return {
        "overview_kpis": reports.overview_kpis(model, period),
        "monthly_revenue": M.monthly_revenue(model, period),
        "monthly_expenses": M.monthly_expenses(model, period),
        "monthly_net_income": M.monthly_net_income(model, period),
        "daily_cash_balance": _slice_daily(model.daily_cash_balance, period, "date"),
        "net_cash_flow_monthly": M.net_cash_flow_monthly(model, period),
        "inflow_outflow_split": reports.inflow_outflow_split(model, period),
        "top_outflows": reports.top_outflows(model, period),
        "top_expense_categories": reports.top_expense_categories(model, period),
        "expense_mom_waterfall": reports.expense_mom_waterfall(model, period),
        "expense_transactions": reports.expense_transactions(model, period),
        "payroll_summary": reports.payroll_summary(model, period),
    }


def report_pages_refresh(spark: SparkSession, feeds_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Write every report-page dataset for one selection; (dataset, rows) read back from storage.

    The typed fact and pay slips are written once first and every dataset is
    computed from those stored tables, so the feeds are parsed only once.
    """
    model = _stored_model(spark, feeds_dir)
    datasets = report_page_datasets(model, _period(start, end))
    stored = {name: _store(df, name, "report_pages") for name, df in datasets.items()}
    return sinks.row_counts(stored, "dataset")


def _stored_model(spark: SparkSession, feeds_dir: str) -> LedgerModel:
    """A model whose fact and pay slips are parsed once and stored, the fact clustered by date."""
    model = _full_model(spark, feeds_dir)
    fact = _store(sinks.clustered_by_date(model.fact, "txn_date"), "fact", "report_pages_input")
    slips = _store(model.payroll_detail, "payroll_detail", "report_pages_input")
    daily = stored(statements.daily_rollup(fact))
    return LedgerModel.from_typed({"fact": fact, "payroll_detail": slips, "daily": daily})


# --- Publishing ---------------------------------------------------------------


def publish_typed_tables(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Replace the six typed tables of the analytics namespace; (table_name, rows) read back."""
    tables = _full_model(spark, feeds_dir).typed_tables()
    accounts = {"Main": _store(tables["bank_main"], "bank_main"), "Secondary": _store(tables["bank_secondary"], "bank_secondary")}
    tables["bank"] = L.union_accounts(accounts)
    rest = {name: _store(tables[name], name) for name in ("bank", "card", "payroll", "payroll_detail")}
    return sinks.row_counts({"bank_main": accounts["Main"], "bank_secondary": accounts["Secondary"], **rest}, "table_name")


def date_clustered_fact_write(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store the fact clustered by date; read back as (year, rows, net_amount) per year of txn_date."""
    fact = _model(spark, feeds_dir).fact
    stored = sinks.write_date_clustered(fact, "txn_date", f"{ANALYTICS}.fact", _table_folder(spark, ANALYTICS, "fact"))
    return stored.groupBy(F.year("txn_date").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("amount").cast("decimal(38,6)").alias("net_amount"),
    )


def publish_views(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Register the fact and the five report views by name; (view_name, rows) queried by name."""
    return sinks.publish_views(_stored_model(spark, feeds_dir).views())


def export_report_snapshot(spark: SparkSession, feeds_dir: str, path: str | None = None) -> DataFrame:
    """Copy the calendar and the six views out for the reporting tool; (dataset, rows) read back."""
    model = _stored_model(spark, feeds_dir)
    datasets = {"calendar": model.calendar, **model.views()}
    return sinks.export_report_snapshot(datasets, path or f"{shared_dir(spark)}/report_snapshot")


def public_demo_fact(spark: SparkSession, feeds_dir: str, secret: str | None = None) -> DataFrame:
    """A copy of the fact for public demos, without employees' names and ids, stored as ``public_demo.fact``.

    Employees get codes that depend on ``secret``, by default the session's setting
    ``spark.ledgerspark.demo.secret``. Without either, a random secret is drawn and the
    codes differ from run to run.
    """
    secret = secret or spark.conf.get("spark.ledgerspark.demo.secret", None) or secrets.token_hex(32)
    model = _full_model(spark, feeds_dir)
    names = model.feeds["payroll_raw"].select("employee_name").union(model.feeds["payroll_detail_raw"].select("employee_name"))
    return _store(demo.public_demo_fact(model.fact, names, secret), "fact", "public_demo")
