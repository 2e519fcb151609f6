"""From raw documents to training sequences: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the
last return the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.lines import drop_repeated_lines
from ledgerspark.llm.near_duplicates import drop_near_duplicates
from ledgerspark.llm.packing import pack_corpus
from ledgerspark.llm.quality import keep_good_documents
from ledgerspark.llm.secret_scan import redact_secrets
from ledgerspark.llm.storage import read_table, staged

STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, writing what each one returns."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
