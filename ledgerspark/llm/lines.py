"""Line deduplication: drop lines that many documents repeat, keeping one copy of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.storage import read_table, staged

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER_CASE, LOWER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Which lines to drop, as (doc_id, n_dropped, dropped), one row per document that loses any.

    ``dropped`` is a compressed bitmap: it maps ``line number div 64`` to the 64
    bits of those lines, and leaves out words without a dropped line.

    Lines are compared without surrounding white space and with A-Z in lower
    case. A line of at least ``least_chars`` characters that stands in at least
    ``least_documents`` documents is dropped from all but the one with the
    largest ``doc_id``. Null texts have one empty line. Rows without a
    ``doc_id`` are neither counted nor changed. Rows that share a ``doc_id``
    count as one document and are taken to hold the same text.

    The lines are dealt by ranges of their hash, document and position, so a
    line that stands in a large part of the corpus spreads over many tasks. The
    count and the keeper of each line are then summed up before they meet.
    """
    line = F.btrim("line", F.lit(WHITE_SPACE))
    hashes = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .select("doc_id", "position", line.alias("line"))
        .where(F.length("line") >= least_chars)
        .select("doc_id", "position", _folded(F.col("line")).alias("line"))
        .select("doc_id", "position", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2"))
    )
    dealt = staged(hashes, "line-hashes").repartitionByRange("key", "key2", F.desc("doc_id"))
    ordered = dealt.sortWithinPartitions("key", "key2", F.desc("doc_id"), "position")
    holders = ordered.groupBy("key", "key2", "doc_id").agg(F.collect_list("position").alias("positions"))
    repeated = holders.groupBy("key", "key2").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    # Read from a table, so that the join can split the holders of a common line over several tasks.
    repeated = staged(repeated.where(F.col("documents") >= least_documents), "repeated-lines")
    surplus = staged(holders, "line-holders").join(repeated, ["key", "key2"]).where("doc_id <> keeper")
    return (
        surplus.select("doc_id", F.explode("positions").alias("position"))
        .repartition("doc_id")
        .groupBy("doc_id", F.expr("position div 64").cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits"))
        .groupBy("doc_id")
        .agg(F.sum(F.bit_count("bits")).alias("n_dropped"), F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def kept_text(text: Column, dropped: Column) -> Column:
    """The text without the lines that the bitmap ``dropped`` marks; the whole text if it is null."""

    def stays(_: Column, position: Column) -> Column:
        bits = F.coalesce(F.element_at(dropped, (position / 64).cast("int")), F.lit(0).cast("bigint"))
        return F.getbit(bits, position % 64) == 0

    kept = F.array_join(F.filter(F.split(text, "\n"), stays), "\n")
    return F.when(dropped.isNull(), text).otherwise(kept)


def _folded(text: Column) -> Column:
    """The text with A-Z in lower case and all other letters as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER_CASE, LOWER_CASE))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its lines, how many of them are dropped, and a digest of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.join(repeated_lines(docs), "doc_id", "left").select(
        "doc_id",
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
        F.sha2(kept_text(F.col("text"), F.col("dropped")), 256).alias("kept_sha256"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with all their columns, their texts without repeated lines and ``n_chars`` counted anew."""
    bitmaps = repeated_lines(docs.select("doc_id", "text")).select(F.col("doc_id").alias("of"), "dropped")
    whole = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document"))
    text = kept_text(F.col("document.text"), F.col("dropped"))
    new = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        new = F.when(F.col("dropped").isNull(), F.col("document")).otherwise(new.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)))
    return whole.join(bitmaps, F.col("document.doc_id") == F.col("of"), "left").select(new.alias("document")).select("document.*")
