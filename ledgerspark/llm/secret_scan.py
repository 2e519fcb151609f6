"""Secret scans: find credentials in texts by their form and by how random they look.

Three patterns find assigned passwords and tokens, access keys and runs of
hexadecimal digits. Other long runs of letters and digits are put through a
battery of randomness tests, since keys of unknown form are drawn at random and
words, names and paths are not.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.storage import read_table, staged

#: Kind, pattern, and how many characters the pattern's group (0: the match) needs.
PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Every assignment that is long enough holds this. It is found faster, so only texts with it are searched for the whole pattern.
ASSIGNED = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}"""
#: Runs whose randomness is tested. Looking back spares a search from the middle of each word.
CANDIDATE = ("random", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", 0, 20)

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings, tried in this order: pattern, alphabet, and the chance that two characters of ordinary words in it are equal.
ENCODINGS = [
    (r"^[0-9A-F]+$", _DIGITS + "ABCDEF", 0.2),
    (r"^[0-9a-f]+$", _DIGITS + "abcdef", 0.2),
    (r"^[A-Z2-7]+$", _UPPER + "234567", 0.065),
    (r"", _UPPER + _LOWER + _DIGITS + "+/", 0.065),
]
#: Share of false discoveries to accept among the runs reported as random.
FALSE_DISCOVERIES = 0.01
#: Limit of the summed squares of the runs and serial-correlation scores, passed by 999 of 1000 random strings.
MOST_ORDER = 13.8
#: p-values are counted in steps of a tenth of a power of ten, the last one holding all that are smaller.
LAST_STEP = 400

REPLACEMENT = "[secret]"

#: Longer texts are searched in segments of at least so many characters. A segment ends with a
#: character that no pattern takes, or with a single space between two words.
SEGMENT_CHARS = 8192
SEGMENT = r"""(?s).{%d}.*?(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<=\w)\x20(?=\w))|.+""" % SEGMENT_CHARS


def _spans(text: Column, matches: Column, pattern: str, kind: str, rank: int) -> Column:
    """Where each match stands: the lengths of the texts between the matches and of the matches themselves, summed up."""
    parts = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,match:string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["end"] + part["gap"]
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["match"].alias("match"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("end"), none.alias("spans"))
    found = F.aggregate(F.filter(parts, lambda part: part["match"].isNotNull()), start, add, lambda done: done["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(none)


def _long_enough(spans: Column, pattern: str, group: int, least: int) -> Column:
    return F.filter(spans, lambda s: F.length(F.regexp_extract(s["match"], pattern, group)) >= least)


def _randomness(match: Column) -> Column:
    """The test results of a run of letters and digits: length band, order, and step of the p-value.

    The p-value is the chance that a run of words would use the alphabet as
    evenly as this one, by the chi-squared statistic; it shrinks with length, so
    short runs aren't reported however even they are. ``order`` sums the squared
    scores of the runs test (changes between the halves of the alphabet) and of
    the correlation between neighbours; it is small for random strings.
    """

    def tests(plain: Column) -> Column:
        found = None
        for pattern, alphabet, coincidence in reversed(ENCODINGS):
            result = _tests(plain, alphabet, coincidence)
            found = result if found is None else F.when(plain.rlike(pattern), result).otherwise(found)
        return found

    return _once(F.translate(F.regexp_replace(match, "=+$", ""), "-_=", "+/"), tests)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used; Spark repeats what expressions on arrays share."""
    return F.transform(F.array(value), use)[0]


def _tests(plain: Column, alphabet: str, coincidence: float) -> Column:
    size = len(alphabet)
    letters = F.array(*map(F.lit, alphabet))
    codes = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c) - 0.5 - size / 2)

    def measure(run: Column) -> Column:
        n, codes = run["n"], run["codes"]
        squares = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(plain, c, F.lit(""))), F.lit(2)))
        uneven = size / n * squares - n
        excess = (n - 1) * (size * coincidence - 1)
        score = (size - 1 + excess - uneven) / F.sqrt(2 * (size - 1 + 2 * excess))
        products = F.zip_with(F.slice(codes, 2, F.size(codes)), F.slice(codes, 1, F.size(codes) - 1), lambda b, a: a * b)
        high = F.size(F.filter(codes, lambda c: c > 0)).cast("double")
        return F.struct(n.alias("n"), score.alias("score"), products.alias("products"), (2 * high * (n - high)).alias("both"))

    def judge(run: Column) -> Column:
        n, score, products, both = (run[name] for name in ("n", "score", "products", "both"))
        # The upper tail of the normal distribution is close to exp(-0.717 x - 0.416 x^2) / 2.
        powers_of_ten = (math.log(2) + 0.717 * score + 0.416 * score * score) / math.log(10)
        step = F.when(score > 0, F.least(F.floor(10 * powers_of_ten), F.lit(LAST_STEP))).otherwise(0)
        runs = 1 + F.size(F.filter(products, lambda p: p < 0))
        runs_score = (runs - 1 - both / n) / F.sqrt(both * (both - n) / (n * n * (n - 1)))
        serial_score = F.aggregate(products, F.lit(0.0), lambda total, p: total + p) / (F.sqrt(n - 1) * (size * size - 1) / 12)
        order = F.when(both > n, runs_score * runs_score + serial_score * serial_score).otherwise(float("inf"))
        return F.struct(F.floor(F.log2(n)).cast("int").alias("band"), order.alias("order"), step.cast("int").alias("step"))

    return _once(_once(F.struct(F.length(plain).cast("double").alias("n"), codes.alias("codes")), measure), judge)


def _segments(text: Column) -> Column:
    """The text cut into (offset, text) where no secret can stand, so that the work on a text grows with its length alone."""
    cut = F.when(F.length(text) > SEGMENT_CHARS, F.regexp_extract_all(text, F.lit(SEGMENT), F.lit(0))).otherwise(F.array(text))

    def add(done: Column, part: Column) -> Column:
        segment = F.struct(done["end"].alias("offset"), part.alias("text"))
        return F.struct((done["end"] + F.length(part)).alias("end"), F.concat(done["segments"], F.array(segment)).alias("segments"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<offset:int,text:string>>").alias("segments"))
    return F.aggregate(cut, start, add, lambda done: done["segments"])


def _scan(rows: DataFrame, false_discoveries: float) -> DataFrame:
    """``rows`` with ``parts`` in place of ``text``: the spans found in each of its segments, counted from the start of the segment."""
    kinds = [*PATTERNS, CANDIDATE]
    other = [F.struct(*(F.col(f"`{c}`") for c in rows.columns if c != "text")).alias("row")]

    def match(segment: Column) -> Column:
        matches = {kind: F.regexp_extract_all(segment["text"], F.lit(pattern), F.lit(0)) for kind, pattern, _, _ in kinds}
        matches["assign"] = F.when(segment["text"].rlike(ASSIGNED), matches["assign"]).otherwise(F.array().cast("array<string>"))
        return F.struct(segment["offset"].alias("offset"), segment["text"].alias("text"), *(found.alias(kind) for kind, found in matches.items()))

    def locate(segment: Column) -> Column:
        spans = {kind: _spans(segment["text"], segment[kind], pattern, kind, rank) for rank, (kind, pattern, _, _) in enumerate(kinds)}
        certain = F.concat(*(_long_enough(spans[kind], pattern, group, least) for kind, pattern, group, least in PATTERNS))
        return F.struct(segment["offset"].alias("offset"), F.array_sort(certain).alias("certain"), spans[CANDIDATE[0]].alias("candidates"))

    def test(segment: Column) -> Column:
        def apart(c: Column) -> Column:
            return ~c["match"].rlike("^(?:[0-9]+|=+)$") & ~F.exists(segment["certain"], lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))

        tested = F.transform(F.filter(segment["candidates"], apart), lambda c: F.struct(_place(c).alias("span"), _randomness(c["match"]).alias("tests")))
        return F.struct(segment["offset"].alias("offset"), F.transform(segment["certain"], _place).alias("certain"), tested.alias("tested"))

    parts = _segments(F.coalesce("text", F.lit("")))
    for step in (match, locate, test):
        parts = F.transform(parts, step)
    tested = staged(rows.select(*other, parts.alias("parts")), "secret-spans")
    tests = tested.select(F.explode("parts.tested").alias("tested")).select(F.explode("tested.tests").alias("t"))
    limits = _step_limits(tests.select("t.*"), false_discoveries)

    def is_random(c: Column) -> Column:
        enough = [(c["tests"]["band"] == band) & (c["tests"]["step"] >= step) for band, step in limits.items()]
        return (c["tests"]["order"] <= MOST_ORDER) & reduce(lambda a, b: a | b, enough, F.lit(False))

    def decide(part: Column) -> Column:
        random = F.transform(F.filter(part["tested"], is_random), lambda c: c["span"])
        return F.struct(part["offset"].alias("offset"), F.array_sort(F.concat(part["certain"], random)).alias("found"))

    return tested.select("row", F.transform("parts", decide).alias("parts"))


def find_secrets(rows: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """``rows`` with ``found`` in place of ``text``: an array of (start, rank, end, kind), by start and rank.

    Positions count code points, the end is exclusive. Spans of the three
    patterns may overlap each other; a span of kind ``random`` overlaps none. A
    null or empty text has no spans.

    Which p-values count as random is settled over all texts together, for each
    band of lengths between two powers of two, so that the expected share of
    words among the reported runs stays below ``false_discoveries``. Only the
    counts per band and step of the p-value are gathered for that.
    """

    def in_text(part: Column) -> Column:
        def move(s: Column) -> Column:
            start, end = s["start"] + part["offset"], s["end"] + part["offset"]
            return F.struct(start.alias("start"), s["rank"].alias("rank"), end.alias("end"), s["kind"].alias("kind"))

        return F.transform(part["found"], move)

    return _scan(rows, false_discoveries).select("row.*", F.flatten(F.transform("parts", in_text)).alias("found"))


def _place(span: Column) -> Column:
    return F.struct(*(span[name].alias(name) for name in ("start", "rank", "end", "kind")))


def _step_limits(tests: DataFrame, false_discoveries: float) -> dict[int, int]:
    """The least step of a p-value that counts, for each band that has one (Benjamini and Hochberg's step-up rule)."""
    band, at_least = Window.partitionBy("band"), Window.partitionBy("band").orderBy(F.desc("step"))
    counts = tests.groupBy("band", "step").count().select("band", "step", F.sum("count").over(at_least).alias("found"), F.sum("count").over(band).alias("all"))
    passed = counts.where(F.pow(F.lit(10.0), -F.col("step") / 10) <= false_discoveries * F.col("found") / F.col("all"))
    return {row["band"]: row["step"] for row in passed.groupBy("band").agg(F.min("step").alias("step")).collect()}


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many secrets of each known form it holds, and where all its secrets stand."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("found", lambda s: s["rank"] < len(PATTERNS))
    counts = [_count("found", kind).alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with all their columns, each secret in their texts replaced and ``n_chars`` counted anew."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    scanned = _scan(docs.select(whole, "text"), FALSE_DISCOVERIES).select("row.document", "parts")

    def clean(segment: Column, part: Column) -> Column:
        text = segment["text"]

        def cut(done: Column, span: Column) -> Column:
            """Add the text up to the span and the replacement; a span that begins inside the last one only extends it."""
            gap = F.substring(text, done["end"] + 1, span["start"] - done["end"])
            new = F.when(span["start"] >= done["end"], F.concat(done["text"], gap, F.lit(REPLACEMENT))).otherwise(done["text"])
            return F.struct(F.greatest(done["end"], span["end"]).alias("end"), new.alias("text"))

        start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
        return F.aggregate(part["found"], start, cut, lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))))

    has_secrets = F.exists("parts", lambda part: F.size(part["found"]) > 0)
    redacted = F.when(has_secrets, F.array_join(F.zip_with(_segments(F.col("document.text")), "parts", clean), ""))
    scanned = scanned.select("document", redacted.alias("redacted"))
    new = F.col("document").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        new = new.withField("n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType))
    return scanned.select(F.when(F.col("redacted").isNotNull(), new).otherwise(F.col("document")).alias("document")).select("document.*")
