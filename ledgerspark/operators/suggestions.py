"""Suggest categories for transactions that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import UNCATEGORIZED
from ledgerspark.operators.variants import description_key


def suggest_categories(transactions: DataFrame) -> DataFrame:
    """``description``, ``rows`` and ``suggested_category`` of every description that has rows without a category.

    The suggestion is the category that most rows of the same description have.
    A description that is never categorised takes that of its counterparty: the
    description without case and without a trailing reference such as ``#123456``.
    It is NULL if that has none either. Categories are compared without case and
    surrounding spaces; NULL, blank and "(Uncategorized)" count as missing.
    """
    spelling = F.regexp_replace("category", r"^\s+|\s+$", "")
    spelling = F.when(~F.lower(spelling).isin("", UNCATEGORIZED.lower()), spelling)
    labelled = transactions.where("description IS NOT NULL").select("description", spelling.alias("spelling"))
    counts = labelled.groupBy("description", F.lower("spelling").alias("label")).agg(F.count(F.lit(1)).alias("rows"), F.min("spelling").alias("spelling"))
    counterparty = F.regexp_replace(description_key(F.col("description")), r"\s*#\d+\s*$", "")
    most = F.max(F.when(F.col("label").isNotNull(), F.struct("rows", "spelling")))["spelling"]

    known = counts.where("label IS NOT NULL").withColumn("counterparty", counterparty)
    known = known.groupBy("counterparty", "label").agg(F.sum("rows").alias("rows"), F.min("spelling").alias("spelling"))
    known = known.groupBy("counterparty").agg(most.alias("usual"))
    missing = counts.groupBy("description").agg(F.sum(F.when(F.col("label").isNull(), F.col("rows"))).alias("rows"), most.alias("own"))
    missing = missing.where("rows IS NOT NULL").withColumn("counterparty", counterparty)
    return missing.join(known, "counterparty", "left").select("description", "rows", F.coalesce("own", "usual").alias("suggested_category"))
