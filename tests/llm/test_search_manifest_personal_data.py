"""Lexical search, Merkle manifest and personal data against brute force, over small odd rows.

All texts, people, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from ledgerspark.llm import lexical_search, merkle, personal_data
from ledgerspark.llm.personal_examples import labelled_sentences

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars int, digest string, position string, `a.b` int"


def _texts() -> list[str | None]:
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["the", "of", "Über", "ñandú", "İx", "a_b", "x-y"]
    texts = [" ".join(rnd.choices(words, k=rnd.randrange(1, 60))) for _ in range(150)]
    return [None, "", " ,.\n", "the", "the " * 5000 + "w1", *texts, *texts[:20], "w3 w3 w3"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(7 * i, text, ("en", None, "ñ", "de", "en")[i % 5], None if i % 4 else "hot", None if i % 9 == 0 else i, "d", "p", 1) for i, text in enumerate(_texts())]
    spark.createDataFrame(rows, DOCUMENT).repartition(4).write.parquet(f"{root}/documents.parquet")
    items = [(1, "the w1 w2 w3 the"), (2, "Über w5, w6"), (3, None), (4, "unheard"), (5, " ".join(f"w{i}" for i in range(40))), (6, "the")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.fixture(scope="module")
def empty_folder(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{root}/{name}.parquet")
    return root


def _ranked(docs: dict[int, str | None], items: list[tuple[int, str | None]]) -> set[tuple]:
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = {i: collections.Counter(term.findall((text or "").translate(FOLD))) for i, text in docs.items()}
    counts = {i: count for i, count in counts.items() if count}
    n_docs, n_terms = len(counts), sum(count.total() for count in counts.values())
    holders = collections.Counter(t for count in counts.values() for t in count)
    best = set()
    for item, text in items:
        scores = {}
        for i, count in counts.items():
            norm = 25 + 75 * count.total() * n_docs // n_terms
            scores[i] = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * norm))
                for t in term.findall((text or "").translate(FOLD))
            )
        ranking = sorted((-score, i) for i, score in scores.items() if score > 0)[:10]
        best |= {(item, rank, i, -score) for rank, (score, i) in enumerate(ranking, 1)}
    return best


def test_best_documents_are_those_of_brute_force(spark, folder, monkeypatch):
    docs = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = [tuple(row) for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = _ranked(docs, items)
    assert {tuple(row) for row in lexical_search.benchmark_documents(spark, folder).collect()} == want
    # Small blocks of items, documents and segments change nothing.
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 4)
    monkeypatch.setattr(lexical_search, "BLOCK", 3)
    monkeypatch.setattr(lexical_search, "SEGMENT_VALUES", 400)
    result = lexical_search.benchmark_documents(spark, folder).collect()
    assert len(result) == len(want) and {tuple(row) for row in result} == want


def test_searching_without_documents_or_items_finds_nothing(spark, folder, empty_folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{empty_folder}/benchmark.parquet")
    assert lexical_search.ranked_documents(docs, items).collect() == []
    assert lexical_search.benchmark_documents(spark, empty_folder).collect() == []


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((nodes[i - 1], "") if i % 2 else ("", "".join(nodes[i + 1 : i + 2])))
        at = [i // 2 for i in at]
        nodes = [_sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def test_proofs_are_those_of_a_plain_tree(spark, folder):
    def leaf(row, added=0):
        n_chars = None if row.n_chars is None else row.n_chars + added
        return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, n_chars, row.text)))

    groups = collections.defaultdict(list)
    for row in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect():
        groups[row.lang].append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([leaf(row) for row in groups[lang]]) for lang in order}
    root, tops = _tree([trees[lang][0] for lang in order])
    want = set()
    for lang, top in zip(order, tops):
        for row, path in zip(groups[lang], trees[lang][1]):
            folded = leaf(row, zlib.crc32(str(row.doc_id).encode()) % 7 == 0)
            for left, right in path + top:
                folded = _sha(left + folded + right)
            proof = _sha("".join(left + right for left, right in path + top))
            want.add((row.doc_id, leaf(row), trees[lang][0], root, proof, folded, folded == root))
    result = merkle.document_proofs(spark, folder).collect()
    assert len(result) == len(want) and {tuple(row) for row in result} == want
    assert {row.verified for row in result} == {True, False}


def test_manifest_of_few_rows(spark, empty_folder):
    assert merkle.document_proofs(spark, empty_folder).collect() == []
    alone = merkle.merkle_proofs(spark.createDataFrame([("x", 1, "d1")], "g string, n int, digest string"), "g", ["n"]).first()
    assert (alone.root, alone.subroot, alone.left, alone.right) == ("d1", "d1", [], [])
    alike = spark.createDataFrame([(None, None, "d1")] * 3, "g string, n int, digest string")
    assert {row.root for row in merkle.merkle_proofs(alike, "g", ["n"]).collect()} == {_sha(_sha("d1d1") + _sha("d1"))}


FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_forms(text: str) -> list[tuple[str, int, int]]:
    def luhn(number: str) -> bool:
        digits = [int(c) for c in number if c.isdigit()][::-1]
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0

    holds = {
        "email": lambda _: True,
        "ip": lambda found: all(int(part) <= 255 for part in found.split(".")),
        "card": luhn,
        "phone": lambda found: 9 <= sum(c.isdigit() for c in found) <= 15,
    }
    spans = [(kind, *m.span()) for kind, pattern in FORMS.items() for m in re.finditer(pattern, text) if holds[kind](m[0])]
    return sorted(spans, key=lambda span: (span[1], list(FORMS).index(span[0])))


def test_known_forms_are_those_of_plain_patterns():
    rnd = random.Random(3)
    texts = ["".join(rnd.choices(letters, k=50)) for letters in ("1234567890 .-+@ab()", "12.@a", "0123456789 -") for _ in range(3000)]
    texts += ["ada@example.com, +1 (555) 010-9999, 4111 1111 1111 1111, 10.0.0.255 and 10.0.0.256", "é a@b.c@d.e"]
    for text in texts:
        assert personal_data.known_forms(text) == _plain_forms(text)


def test_long_runs_take_little_time():
    assert personal_data.known_forms("1" * 1_000_000 + "a" * 1_000_000 + "@") == []


def test_recogniser_finds_new_people_and_leaves_prose_alone():
    tagger = personal_data.default_tagger()
    held_out = labelled_sentences(seed=77, repeats=8)
    found = tagger.find(personal_data.pa.array([text for text, _ in held_out]))
    right = sum(len(set(spans) & set(own)) for (_, spans), own in zip(held_out, found))
    assert right / sum(len(spans) for _, spans in held_out) > 0.95
    assert right / sum(map(len, found)) > 0.95
    text = "It rained. Mr. John Carpenter came to the door. The United Nations met in New York on Monday."
    assert [(kind, text[a:b]) for kind, a, b in tagger.find(personal_data.pa.array([text]))[0]] == [("name", "John Carpenter")]


def test_document_personal_data(spark, tmp_path):
    texts = ["Ünser Herr: write to ada@example.com.\nRegards, Grace Hopperton", None, "", "plain words only", "x " * 100_000 + "10.1.2.3"]
    spark.createDataFrame(list(enumerate(texts * 2)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row.doc_id: row for row in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == 10
    for i, text in enumerate(texts * 2):
        forms = [f"{kind}:{a}:{b}" for kind, a, b in _plain_forms(text or "")]
        assert rows[i].base_sha256 == _sha(",".join(forms))
        assert set(forms) <= set(rows[i].spans.split(",")) | {""}
        assert (rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone) == tuple(sum(f.startswith(kind) for f in forms) for kind in FORMS)
    start = texts[0].index("Grace")
    assert f"name:{start}:{len(texts[0])}" in rows[0].spans
    assert rows[1].spans == rows[2].spans == rows[3].spans == ""
