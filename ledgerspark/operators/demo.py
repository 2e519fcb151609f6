"""A copy of the fact that can be shown in public: no employee can be recognised, and every figure stays the same."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.ledger import PAYROLL_SOURCE
from ledgerspark.session import stored_table

HIDDEN_NAME = "(name)"
#: Names are looked up by this many letters on either side of their first space.
_EDGE = 4


def employee_codes(ids: F.Column, secret: str) -> F.Column:
    """A code for each employee id, the same whenever the secret is the same; NULL for NULL.

    The codes are keyed digests (HMAC-SHA256). They are computed in Python so that
    the secret doesn't stand in the query plan, which Spark writes to its logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def code(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(key, v.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return code(ids)


def _folded(text: F.Column) -> F.Column:
    """The text in lower case, with one form of the Greek sigma wherever it stands."""
    return F.translate(F.lower(text), "ς", "σ")


def _matching_text(text: F.Column) -> F.Column:
    """The text with single spaces, and with one form of all letters that differ only by case.

    Some letters share only their upper case (the dotless i and i), so it is taken first.
    """
    return F.regexp_replace(F.translate(F.lower(F.upper(_folded(text))), "ς\u0307", "σ"), r"\s+", " ")


def _full_names(names: DataFrame) -> DataFrame:
    """The distinct names of at least two words in ``employee_name``, as (name, whole, key, first, rest).

    ``whole`` is the name's matching text, with the lengths of its first word and of
    the ``rest``, and ``key`` the letters on either side of the space between them.
    """
    name = F.regexp_replace(_folded(F.col("employee_name")), r"^\s+|\s+$", "")
    whole = names.select("employee_name").distinct().select(name.alias("name")).where(F.col("name").rlike(r"\S\s+\S")).distinct().withColumn("whole", _matching_text(F.col("name")))
    first = F.substring_index("whole", " ", 1)
    sized = whole.withColumn("first", F.length(first)).withColumn("rest", F.length("whole") - F.col("first") - 1)
    return sized.withColumn("key", _key(first, F.right("whole", F.col("rest")), _EDGE, _EDGE))


def _key(before: F.Column, after: F.Column, left: int, right: int) -> F.Column:
    return F.concat_ws(" ", F.right(before, F.lit(left)), F.left(after, F.lit(right)))


def _name_patterns(texts: DataFrame, names: DataFrame) -> DataFrame:
    """For each ``description`` that holds a name, its hash and a pattern of these names, longest first.

    A name inside a text has the same letters around its first space as the text has
    there. So texts and names meet by these letters first. Many names may share them,
    so they only tell how long such names are. The part of the text that is as long is
    then looked up among the whole names, and no text meets names that it doesn't hold.
    """
    names = stored_table(_full_names(names))
    edges = F.collect_set(F.struct(*(F.least(F.lit(_EDGE), size) for size in ("first", "rest"))))
    first, rest, edges = names.agg(F.max("first"), F.max("rest"), edges).first()
    around = F.lit(rf"(?s)(\S{{1,{first or 1}}})(?= (.{{1,{rest or 1}}}))")
    before, after = (F.regexp_extract_all("flat", around, F.lit(side)) for side in (1, 2))
    keys = F.array_distinct(F.array(*(_key(F.col("gap.before"), F.col("gap.after"), *edge) for edge in edges)).cast("array<string>"))
    gaps = (
        texts.select("description")
        .distinct()
        .select(F.xxhash64("description").alias("text"), _matching_text(F.col("description")).alias("flat"))
        .select("text", F.explode(F.arrays_zip(before.alias("before"), after.alias("after"))).alias("gap"))
        .select("text", "gap", F.explode(keys).alias("key"))
    )
    sizes = stored_table(names.groupBy("key").agg(F.collect_set(F.struct("first", "rest")).alias("sizes")))
    parts = gaps.join(sizes, "key").select("text", "gap", F.explode("sizes").alias("size"))
    whole = F.concat_ws(" ", F.right("gap.before", F.col("size.first")), F.left("gap.after", F.col("size.rest")))
    quoted = F.regexp_replace("name", r"([^\p{L}\p{N}\s])", r"\\$1")
    found = parts.select("text", whole.alias("whole")).join(names, "whole").groupBy("text").agg(F.collect_set(F.struct(-F.length("name"), quoted.alias("quoted"))).alias("names"))
    return found.select("text", F.concat(F.lit("(?iu)"), F.concat_ws("|", F.array_sort("names")["quoted"])).alias("names"))


def without_names(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` with each full name of ``names.employee_name`` in their ``description`` replaced by "(name)".

    Names of at least two words are found in any case, also inside longer words.
    Where names overlap, the one that starts first is replaced, the longest of these.
    """
    patterns = stored_table(_name_patterns(rows, names))
    clean = F.when(F.col("names").isNull(), F.col("description")).otherwise(F.regexp_replace("description", F.col("names"), F.lit(HIDDEN_NAME)))
    joined = rows.withColumn("text", F.xxhash64("description")).join(patterns, "text", "left")
    return joined.withColumn("description", clean).select(rows.columns)


def public_demo_fact(fact: DataFrame, names: DataFrame, secret: str) -> DataFrame:
    """The fact with a code in place of each employee's id and name, and without employees' names elsewhere.

    Payroll rows hold the code as transaction id and description. Dates, amounts,
    categories, types, balances and sources are those of the fact, so every report
    figure, headcounts included, is the same. Repeated rows are kept.
    """
    payroll = fact.where(F.col("source") == PAYROLL_SOURCE).withColumn("transaction_id", employee_codes(F.col("transaction_id"), secret))
    others = without_names(fact.where(F.col("source") != PAYROLL_SOURCE), names)
    return others.unionByName(payroll.withColumn("description", F.col("transaction_id")))
