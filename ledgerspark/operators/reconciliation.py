"""Reconcile the payroll payment feed with the pay-slip feed, and each slip with itself.

The payroll service exports payments and pay slips separately, and a payment
can be missing from one feed but present in the other. ``payroll_feeds``
lines both up per employee and pay date: how many payments and slips there
are, what was paid and what the slips say was net pay, and which side is
missing.

Each side is summed per (employee_id, pay_date) before the join, with partial
sums on every partition, so the full outer join meets one row per key and side.
Both aggregates come out hash-partitioned on the join keys, which the join
reuses without another shuffle. A NULL employee or date matches nothing: such
rows are reported on their own side.

``pay_slip_check`` tests every slip against its own arithmetic: gross pay less
the deductions must be net pay. A slip missing exactly one of those terms can
be completed from the others, so the check also gives the value that balances
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.schemas import MONEY_SUM

MATCHED, PAYMENT_ONLY, SLIP_ONLY = "matched", "payment_only", "slip_only"
KEYS = ["employee_id", "pay_date"]


def payroll_feeds(payroll: DataFrame, payroll_detail: DataFrame) -> DataFrame:
    """(employee_id, pay_date, payments, paid, slips, slip_net, status) for every key in either feed.

    ``paid`` sums payment amounts as exported; ``slip_net`` sums the slips'
    net pay. Counts are 0 on the missing side, and its sum is NULL.
    """
    payments = payroll.groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"), F.sum("amount").cast(MONEY_SUM).alias("paid")
    )
    slips = payroll_detail.groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("slips"), F.sum("net_pay").cast(MONEY_SUM).alias("slip_net")
    )
    p, s = payments.alias("p"), slips.alias("s")
    on = (F.col("p.employee_id") == F.col("s.employee_id")) & (F.col("p.pay_date") == F.col("s.pay_date"))
    found_p, found_s = F.col("p.payments").isNotNull(), F.col("s.slips").isNotNull()
    return p.join(s, on=on, how="full_outer").select(
        F.when(found_p, F.col("p.employee_id")).otherwise(F.col("s.employee_id")).alias("employee_id"),
        F.when(found_p, F.col("p.pay_date")).otherwise(F.col("s.pay_date")).alias("pay_date"),
        F.coalesce("p.payments", F.lit(0)).cast("bigint").alias("payments"),
        F.col("p.paid").alias("paid"),
        F.coalesce("s.slips", F.lit(0)).cast("bigint").alias("slips"),
        F.col("s.slip_net").alias("slip_net"),
        F.when(found_p & found_s, F.lit(MATCHED))
        .when(found_p, F.lit(PAYMENT_ONLY))
        .otherwise(F.lit(SLIP_ONLY))
        .alias("status"),
    )


# The pay-slip identity: gross pay less the five deductions is net pay. Each
# term with the sign it carries when the identity is written as a sum that is 0.
SLIP_TERMS = {
    "gross_pay": 1,
    "federal_tax": -1,
    "provincial_tax": -1,
    "cpp": -1,
    "ei": -1,
    "other_deductions": -1,
    "net_pay": -1,
}
BALANCED, UNBALANCED, RECOVERABLE, INCOMPLETE = "balanced", "unbalanced", "recoverable", "incomplete"


def pay_slip_check(payroll_detail: DataFrame) -> DataFrame:
    """Every pay slip tested against gross - deductions = net, with a single missing term recovered.

    (employee_id, employee_name, role, pay_date, gross_pay, deductions, net_pay,
    difference, missing_terms, status, recovered_term, recovered_value).
    ``deductions`` sums the five deductions and ``difference`` is net pay less
    (gross pay less deductions); both are NULL unless all seven terms are
    present. ``status`` is balanced or unbalanced for a complete slip,
    recoverable when exactly one term is missing (its name and the value that
    balances the slip are then given) and incomplete otherwise. Employer
    contributions, tips and reimbursements are not part of the identity.

    One projection per slip: no shuffle, and the work is spread like the scan.
    """
    missing = sum(F.col(term).isNull().cast("int") for term in SLIP_TERMS)
    # With exactly one term missing, the signed terms present sum to minus the
    # missing signed term: the missing value is that sum, negated for a term
    # that counts positively.
    present = {term: F.coalesce(F.col(term), F.lit(0)) for term in SLIP_TERMS}
    present_sum = present["gross_pay"]
    for term, sign in SLIP_TERMS.items():
        if sign < 0:
            present_sum = present_sum - present[term]
    missing_term = F.coalesce(*[F.when(F.col(term).isNull(), F.lit(term)) for term in SLIP_TERMS])
    positive_terms = [term for term, sign in SLIP_TERMS.items() if sign > 0]
    recovered = F.when(missing_term.isin(positive_terms), -present_sum).otherwise(present_sum)
    deduction_terms = [term for term, sign in SLIP_TERMS.items() if sign < 0 and term != "net_pay"]
    deductions = F.col(deduction_terms[0])
    for term in deduction_terms[1:]:
        deductions = deductions + F.col(term)
    difference = F.col("net_pay") - (F.col("gross_pay") - deductions)
    return (
        payroll_detail.select(
            "employee_id",
            "employee_name",
            "role",
            "pay_date",
            *SLIP_TERMS,
            missing.alias("missing_terms"),
            recovered.alias("recovered"),
            missing_term.alias("missing_term"),
            deductions.cast(MONEY_SUM).alias("deductions"),
            difference.cast(MONEY_SUM).alias("difference"),
        )
        .select(
            "employee_id",
            "employee_name",
            "role",
            "pay_date",
            "gross_pay",
            "deductions",
            "net_pay",
            "difference",
            "missing_terms",
            F.when((F.col("missing_terms") == 0) & (F.col("difference") == 0), F.lit(BALANCED))
            .when(F.col("missing_terms") == 0, F.lit(UNBALANCED))
            .when(F.col("missing_terms") == 1, F.lit(RECOVERABLE))
            .otherwise(F.lit(INCOMPLETE))
            .alias("status"),
            F.when(F.col("missing_terms") == 1, F.col("missing_term")).alias("recovered_term"),
            F.when(F.col("missing_terms") == 1, F.col("recovered")).cast(MONEY_SUM).alias("recovered_value"),
        )
    )
