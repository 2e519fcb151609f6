"""What late deliveries changed in months whose books were already closed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import try_parse_date, try_parse_money
from ledgerspark.operators.ledger import BANK_ACCOUNTS, bank_signed_amount, card_signed_amount
from ledgerspark.operators.quality import utc_date
from ledgerspark.schemas import FEEDS, MONEY_SUM


def restated_months(feeds: dict[str, DataFrame], close_days: int = 10) -> DataFrame:
    """Revenue and expenses per transaction month, as closed and as known now, with the number of late rows.

    A month closes at the end (UTC) of day ``close_days`` of the following month;
    rows delivered after that are late. Rows without a date or an amount are left
    out, and repeated rows count each time, as in the fact.
    """
    frames = []
    for name, raw in feeds.items():
        typed = raw.select(try_parse_date(FEEDS[name][1]).alias("txn_date"), "type", try_parse_money("amount").alias("amount"), "exported_at")
        signed = bank_signed_amount() if name in BANK_ACCOUNTS else card_signed_amount()
        month = F.trunc("txn_date", "month")
        late = utc_date("exported_at") >= F.date_add(F.add_months(month, 1), close_days)
        frames.append(typed.select(month.alias("month"), signed.alias("amount"), F.coalesce(late, F.lit(False)).alias("late")))
    rows = reduce(DataFrame.unionAll, frames).where("month IS NOT NULL AND amount IS NOT NULL")
    inflow, outflow = F.greatest("amount", F.lit(0)), F.greatest(-F.col("amount"), F.lit(0))

    def closed(amount):
        return F.when(F.col("late"), 0).otherwise(amount)

    sums = {"revenue_closed": closed(inflow), "revenue_now": inflow, "expenses_closed": closed(outflow), "expenses_now": outflow}
    return rows.groupBy("month").agg(*[F.sum(amount).cast(MONEY_SUM).alias(name) for name, amount in sums.items()], F.count_if("late").alias("late_rows"))
