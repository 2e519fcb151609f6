"""Merchants behind the spellings of their names, misspellings included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.variants import payee_name
from ledgerspark.session import stored

#: A name with at least so many rows, and one in so many of all rows, is a merchant of its own.
COMMON_ROWS, COMMON_SHARE = 20, 5000
#: Names of fewer characters are too alike to be taken for misspellings.
LEAST_LENGTH = 8
#: How many times as many rows the right spelling has at least.
TIMES_AS_COMMON = 5
#: Each step doubles the chains of spellings that are followed; none is longer, as rows grow with every link.
_STEPS = 4


def _halves(name: Column) -> Column:
    """What two names have in common, one way or the other, if one letter is all that differs.

    For the length of the longer of the two, either the first or the second half is
    the same in both.
    """
    lengths = F.array(F.length(name), F.length(name) + 1)

    def key(length: Column, first: bool, text: Column) -> Column:
        return F.struct(length.alias("length"), F.lit(first).alias("first"), text.alias("text"))

    def keys(length: Column) -> Column:
        half = F.floor(length / 2).cast("int")
        return F.array(key(length, True, F.left(name, half)), key(length, False, F.right(name, length - half)))

    return F.flatten(F.transform(lengths, keys))


def misspellings(names: DataFrame) -> DataFrame:
    """(name, counterparty) for names that are one letter off a far more common one; ``names`` has name and rows.

    A common name is never a misspelling. Among several candidates the most common
    one is taken, and a chain of misspellings leads to its end.
    """
    total = names.agg(F.sum("rows")).first()[0] or 0
    common = (F.col("rows") >= COMMON_ROWS) & (F.col("rows") * COMMON_SHARE >= total)
    keyed = names.where(F.length("name") >= LEAST_LENGTH - 1).select("name", "rows", common.alias("common"), F.explode(_halves(F.col("name"))).alias("half"))
    right = keyed.where(F.length("name") >= LEAST_LENGTH).select("half", F.col("name").alias("right"), F.col("rows").alias("right_rows"))
    pairs = keyed.where("NOT common").join(right, "half").where((F.col("right_rows") >= F.col("rows") * TIMES_AS_COMMON) & (F.levenshtein("name", "right", 1) == 1))
    links = stored(pairs.groupBy("name").agg(F.max(F.struct("right_rows", "right")).alias("best")).select("name", F.col("best.right").alias("counterparty")))
    for _ in range(_STEPS):
        further = links.select(F.col("name").alias("counterparty"), F.col("counterparty").alias("further"))
        links = stored(links.join(further, "counterparty", "left").select("name", F.coalesce("further", "counterparty").alias("counterparty")))
    return links


def counterparty_clusters(transactions: DataFrame) -> DataFrame:
    """(description, rows, outflow, counterparty) per description; all spellings of a merchant share a counterparty.

    Case, outer spaces, references and Unicode form don't tell merchants apart.
    Rows without a description are left out.
    """
    spent = F.sum(F.greatest(-F.col("amount"), F.lit(0))).cast("decimal(38,6)")
    counted = transactions.where("description IS NOT NULL").groupBy("description").agg(F.count(F.lit(1)).alias("rows"), F.coalesce(spent, F.lit(0).cast("decimal(38,6)")).alias("outflow"))
    named = stored(counted.withColumn("name", payee_name(F.col("description"))))
    links = misspellings(named.groupBy("name").agg(F.sum("rows").alias("rows")))
    return named.join(links, "name", "left").select("description", "rows", "outflow", F.coalesce("counterparty", "name").alias("counterparty"))
