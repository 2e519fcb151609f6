"""Year-end pay statements from the pay slips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.schemas import MONEY_SUM, PAY_COMPONENTS


def annual_tax_slips(slips: DataFrame) -> DataFrame:
    """One row per employee and calendar year: name, number of slips and the sum of each pay component.

    A slip delivered repeatedly counts once. The name is that of the year's latest
    slip that has one. Slips without an employee or a date belong to no year; see
    ``unassigned_slips``.
    """
    named = F.when(F.col("employee_name").isNotNull(), F.struct("pay_date", "employee_name"))
    return (
        slips.distinct()
        .where("employee_id IS NOT NULL AND pay_date IS NOT NULL")
        .groupBy("employee_id", F.year("pay_date").alias("year"))
        .agg(
            F.max(named)["employee_name"].alias("employee_name"),
            F.count(F.lit(1)).alias("slips"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in PAY_COMPONENTS],
        )
    )


def unassigned_slips(slips: DataFrame) -> DataFrame:
    """The distinct slips that no yearly statement can include, for lack of an employee or a date."""
    return slips.where("employee_id IS NULL OR pay_date IS NULL").distinct()
