"""The whole corpus pipeline over small made-up documents, with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars int, `a.b` int, kept string"
SHARED = "This very line stands in every one of these documents, word for word."
PASSWORD = "password = hunter2hunter2X"


def _documents() -> list[str | None]:
    rnd = random.Random(2)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "ta") for b in ("ben", "dor", "fin", "gal", "hem", "sil")]
    texts = [" ".join(rnd.choices(words, k=120)) + "." for _ in range(30)]
    texts[1] = texts[0] + " ben"  # a near copy
    texts[2] += f" {PASSWORD} end"
    return [f"{text}\n{SHARED}" for text in texts] + ["too short", None, "", "again and again " * 100]


def test_stages_filter_clean_and_pack(spark, tmp_path):
    texts = _documents()
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, "x") for i, t in enumerate(texts)], COLUMNS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 30), 0) for i in range(len(texts))], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0].strip("`") for c in COLUMNS.split(", ")]
        left[name] = {row.doc_id: row.text for row in docs.collect()}
    assert set(left["quality_rules"]) == set(range(30))
    assert [i for i, text in left["line_dedup"].items() if SHARED in text] == [29]
    assert set(left["near_duplicates"]) == set(range(30)) - {1}
    assert PASSWORD.split()[-1] not in left["secret_scan"][2] and left["secret_scan"][3] == left["near_duplicates"][3]
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in pieces.select("doc_id").collect()} == set(left["secret_scan"])


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
