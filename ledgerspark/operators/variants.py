"""Spelling variants of labels, as input for a cleaning map.

Exports spell the same category or counterparty in several ways: other case,
surrounding spaces, composed or decomposed accents. ``label_variants`` groups
the labels of one column by a matching key and reports, for every label, its
row count, how many spellings share its key and the key's most used spelling.

Rows are counted per label first, with partial counts on every partition, so
the hot card merchant (about a tenth of the card rows) is one small partial row
per task. Only distinct labels are keyed and ranked; a key's window holds just
its spellings, never its rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def category_key(label: Column) -> Column:
    """The category matching key: lower case, surrounding spaces removed."""
    return F.lower(F.trim(label))


def _description_key_udf():
    # Defined inside a function so that the UDF travels to the executors by
    # value and needs no installed package there.
    def fold(labels: pd.Series) -> pd.Series:
        import unicodedata

        return labels.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).lower())

    return pandas_udf(fold, T.StringType())


def description_key(label: Column) -> Column:
    """The description matching key: Unicode NFC normalization, then lower case.

    Spark has no Unicode normalization function, so this runs in Python on
    Arrow batches; callers apply it to distinct descriptions only.
    """
    return _description_key_udf()(label)


def without_reference(description: Column) -> Column:
    """The description up to the first `` #`` or `` // ``, where exports add a reference."""
    return F.split(description, " #| // ", 2)[0]


def payee_name(description: Column) -> Column:
    """Who a payment went to: the key of the description without its reference and outer spaces.

    Plain ASCII needs no normalization, so only other texts go through Python.
    """
    name = without_reference(description)
    plain = F.octet_length(name) == F.length(name)
    return F.trim(F.when(plain, F.lower(name)).otherwise(description_key(F.when(~plain, name))))


def label_variants(df: DataFrame, column: str, key: Column, key_name: str) -> DataFrame:
    """(key_name, column, rows, variants, canonical) for every distinct label of ``column``.

    ``key`` is an expression over ``column``. ``canonical`` is the key's label
    with the most rows, the smallest label on a tie. A NULL label has a NULL
    key and forms its own group.
    """
    counted = df.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    keyed = counted.withColumn(key_name, key)
    group = Window.partitionBy(key_name)
    ranked = group.orderBy(F.desc("rows"), F.asc_nulls_first(column)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return keyed.select(
        key_name,
        column,
        "rows",
        F.count(F.lit(1)).over(group).cast("bigint").alias("variants"),
        F.first(column).over(ranked).alias("canonical"),
    )
