"""Tokens, web archives, page texts and vector search against other libraries, round trips and brute force.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import time
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from ledgerspark.llm import byte_bpe, nearest_vectors, warc
from ledgerspark.llm.html_text import extract_text, main_text

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_tokens_equal_another_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(path).read_bytes().splitlines())}
    other = tiktoken.Encoding("other", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(3)
    parts = ["'", " ", "\n", "s", "t", "re", "'ll", "'s", "1", "٣", "é", "漢", "🙂", "　", "\t", "!", "'ve", "  ", "\r\n", "<|endoftext|>", "½", "A"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(0, 25))) for _ in range(2000)] + ["", "x" * 100_000, "a " * 50_000]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id bigint, text string")
    encoded = byte_bpe.encode_documents(docs, path)
    for row in encoded.collect():
        text = texts[row.doc_id] if row.doc_id >= 0 else ""
        assert row.ids == other.encode_ordinary(text)
        assert row.starts == other.decode_with_offsets(row.ids)[1]
    decoded = {r.doc_id: r.text for r in byte_bpe.decode_documents(encoded, path).collect()}
    assert decoded == {**dict(enumerate(texts)), -1: ""}
    assert byte_bpe.encode_documents(docs.where("false"), path).count() == 0


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>one</p>", "", None, "a\r\n\r\nWARC/1.1\r\nb\n", "é" * 3000, "<p>one</p>", "\n", "<p>one</p>"]
    pages = spark.createDataFrame([(i, f"http://x.example/{i}\n", h, "extra") for i, h in enumerate(html)], "page_id bigint, url string, html string, digest string")
    warc.write_archive(pages, str(tmp_path / "warc"))
    chunks = warc.read_archive(spark, str(tmp_path / "warc"), chunk_bytes=1000).collect()
    first = {h or "": i for i, h in reversed(list(enumerate(html)))}
    for i, h in enumerate(html):
        payload, own = (h or "").encode(), sorted((c for c in chunks if c.record_id == f"urn:page:{i}"), key=lambda c: c.chunk)
        response = first[h or ""] == i
        assert own[0].record_type == ("response" if response else "revisit")
        assert own[0].refers_to == (None if response else f"urn:page:{first[h or '']}")
        assert b"".join(bytes(c.data) for c in own) == (payload if response else b"")
        assert [c.last for c in own] == [False] * (len(own) - 1) + [True] and all(len(c.data) <= 1000 for c in own)
        if response:
            assert own[-1].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and own[-1].payload_bytes == len(payload)
    assert all(gzip.open(f).read(5) == b"WARC/" for f in (tmp_path / "warc").glob("part-*.gz"))


def test_archived_pages_on_long_lines_and_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "PIECE_BYTES", 1000)
    html = ["é" * 5001, None, "", "a\n" * 900, "\n" * 3000, "x" * 1000, "é" * 5001, "0\r\n\r\n" * 400, "y" * 3_000_000]
    rows = [(i, "u v", text, 1) for i, text in enumerate(html)] + [(None, "u", "no id", 1)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string, `a.b` int").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    want = set()
    for i, text in enumerate(html):
        data, first = (text or "").encode(), [t or "" for t in html].index(text or "")
        kind = ("response", None) if first == i else ("revisit", first)
        want.add((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *kind))
    assert {tuple(row) for row in warc.archived_pages(spark, str(tmp_path)).collect()} == want
    none = spark.read.parquet(f"{tmp_path}/pages.parquet").where("false")
    none.write.parquet(f"{tmp_path}/none/pages.parquet")
    assert warc.archived_pages(spark, f"{tmp_path}/none").collect() == []
    assert extract_text(none).collect() == []


def test_main_text_by_names_and_without_end_tags():
    text = "<p>The article tells a long story, sentence after sentence, about nothing in particular."
    want = "The article tells a long story, sentence after sentence, about nothing in particular."
    assert main_text(f"<html><head><title>No</title><meta charset=utf-8><body>{text}") == want
    assert main_text(f"<title>No</title><head><script>1</script><div>{text}</div>") == want
    names = ["site-footer", "page-footer", "site-header", "main-menu", "post-comments", "article-comments", "user-comments", "top-notice", "right-sidebar", "google-ad"]
    for name in names:
        for article in (f"<article>{text}</article>", f"<div class='text'>{text}</div>"):
            assert main_text(f"<body>{article}<div class='{name}'><p>Something else stands here.</p></div>") == want, name
            assert main_text(f"<body><div id='{name}'>Something else stands here.</div>{article}") == want, name
    assert main_text(f"<body class='x'><div class='with-sidebar category-ads'>{text}</div>") == want


def test_deeply_nested_pages_take_little_time():
    began = time.monotonic()
    for tag in ("<div>", "<div class=menu>", "<p><b>", "<li>", "<span>", "<header>", "<ul><li>"):
        main_text("<p>" + tag * 100_000 + "end")
    assert time.monotonic() - began < 120


def test_main_text(spark):
    article = "<h1>Short  title</h1><p>First &amp; <b>bold<br>line</b> of text, quite long.<p>Tom&eacute; said: a < b &copy;"
    around = '<html><head><title>No</title><script>var t="</p>";</script></head><body><nav><a href=/>Menu</a></nav><header>Site</header>{}<footer>Foot</footer>'
    want = "Short title\nFirst & bold line of text, quite long.\nTomé said: a < b ©"
    comments = '<section class="comments"><p>A reader writes a rather long comment here, longer than anything else on the page.</p></section>'
    for body in (f"<article>{article}</article>", f'<div class="text">{article}</div><div class="sidebar-left">Aside</div>', f"<main>{article}{comments}</main>"):
        assert main_text(around.format(body)) == want
    assert main_text("") == main_text("<html><body><nav>x</nav></body></html>") == "" and main_text("plain\ntext") == "plain text"
    pages = spark.createDataFrame([(1, "u", None), (2, None, article)], "page_id bigint, url string, html string")
    assert {r.page_id: (r.url, r.text, r.n_chars) for r in extract_text(pages).collect()} == {1: ("u", "", 0), 2: (None, want, len(want))}


def test_main_text_in_frames_named_for_other_parts():
    text = "<h1>A title</h1><p>The first paragraph of a page, with some text.</p><p>The second one, which is about as long.</p>"
    want = "A title\nThe first paragraph of a page, with some text.\nThe second one, which is about as long."
    menu = '<div class="menu"><a href="/">Home</a> <a href="/a">About us</a></div>'
    comments = f'<div id="comments" class="comments-area">{"<article><p>A reader writes a long comment here, with many words.</p></article>" * 9}</div>'
    fields = '<input name="q"><label for="t">Topic</label><select id="t"><option>All</select><textarea>Ask</textarea><button>Search</button>'
    pages = [
        f'<form id="aspnetForm" method="post">{menu}<div>{text}</div>{fields}</form>',
        f'<div class="sidebar-right">{menu}<div>{text}</div></div>',
        f'<div id="page" class="nav-fixed">{menu}<article>{text}</article>{comments}</div>',
        f"<aside>{menu}<main>{text}</main></aside>",
        f"<article>{text}</article>{comments}",
        f'<div class="cookies-accepted">{text}</div>',
        f'<article>{text}</article><div class="social-wall">{"Words that somebody else posted. " * 30}</div>',
    ]
    for page in pages:
        assert main_text(f"<html><head><title>No</title></head><body>{page}<footer>Foot</footer></body></html>") == want, page


def test_nearest_vectors(spark):
    rnd = np.random.default_rng(5)
    points = rnd.normal(size=(1500, 24)) * rnd.choice([1.0, 1.2, 6.0], (1500, 1))
    points[200:400] = points[200]  # many equal vectors
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(points)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [float("inf")] + [0.0] * 23), (5005, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = nearest_vectors.nearest_vectors(frame, frame.where("vec_id % 20 = 0")).toPandas()
    exact = np.array([v for _, v in rows])
    hits = 0
    for i in range(0, 1500, 20):
        scores = np.einsum("d,jd->j", exact[i], exact)
        scores[i] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        own = found[found.query_id == i].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 21)) and np.allclose(own.score, scores[own.vec_id], rtol=1e-12)
        hits += len(set(own.vec_id) & set(best))
    assert hits >= 0.9 * 75 * 20 and set(found.query_id) == set(range(0, 1500, 20))
    assert nearest_vectors.nearest_vectors(frame.where("vec_id >= 5000"), frame).count() == 0


def test_nearest_vectors_of_few_or_far_vectors(spark):
    """Small tables give all candidates, and a vector far from all others has as many neighbours as any."""
    rnd = np.random.default_rng(3)
    few = rnd.normal(size=(15, 64))
    crowd = np.vstack([rnd.normal(size=(1, 64)) + 0.01 * rnd.normal(size=(300, 64)), rnd.normal(size=(5, 64))])
    for points in (few, crowd):
        frame = spark.createDataFrame([(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(points)], "vec_id bigint, embedding array<float>")
        exact = np.array([r.embedding for r in frame.orderBy("vec_id").collect()])
        found = nearest_vectors.nearest_vectors(frame, frame.where("vec_id < 10 OR vec_id >= 300")).toPandas()
        for i in {*range(10), *range(300, len(points))}:
            own = found[found.query_id == i].sort_values("rank")
            others = np.delete(np.arange(len(points)), i)
            assert list(own["rank"]) == list(range(1, min(20, len(others)) + 1))
            if len(points) < 20:
                assert list(own.vec_id) == sorted(others, key=lambda j: -exact[i] @ exact[j])


def test_document_tokens(spark, data_root):
    """The digests of real documents are those of another library's ids and of the texts themselves."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(path).read_bytes().splitlines())}
    other = tiktoken.Encoding("other", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    found = byte_bpe.document_tokens(spark, f"{data_root}/odd").collect()
    assert len(found) == len(texts)
    for row in found:
        ids = other.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
