"""License scans: recognise licences by the sentences that their texts and notices consist of."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.storage import read_table


def _granted(name: str) -> str:
    """A licence name that stands first or later among those under which a sentence puts a work."""
    grant = r"(?:(?:released|licensed|distributed|available|licenses this file to you) under|subject to|under a) "
    return rf"(?:\b(?:under|of|or|and|either|both)|[,;:]) (?:the terms of )?(?:the |an? )?{name}(?<={grant}.{{0,400}})"


_GPL_VERSION = r",?(?: as published by the free software foundation[,;:]?)? (?:version |v\.? ?)"
_FREE = r"is free software[:;,]? you can redistribute it and/or modify it under the terms of the gnu "
_CC = "(?:cc by{}|creative commons attribution{}) 4\\.0"

#: Identifiers of licence sentences and the words by which they are known in a normalised sentence, in any case of letters.
#: A sentence has every identifier whose words it has. Words that may go on after the end of others stand before them.
SENTENCES = {
    "apache-2": _granted(r"apache license,? (?:version |v\.? ?)?2\.0"),
    "apache-terms": r"you may not use this file except in compliance with the license",
    "mit-release": _granted("mit license"),
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included",
    "isc-grant": r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose",
    "bsd-grant": r"redistribution and use in source and binary forms",
    "bsd-source": r"redistributions of source code must retain",
    "bsd-binary": r"redistributions in binary form must reproduce",
    "bsd-names": r"may (?:not )?be used to endorse",
    "agpl-3": rf"gnu affero general public license{_GPL_VERSION}3",
    "lgpl-3": rf"gnu lesser general public license{_GPL_VERSION}3",
    "lgpl-2.1": rf"gnu lesser general public license{_GPL_VERSION}2\.1",
    "gpl-3": rf"gnu general public license{_GPL_VERSION}3",
    "gpl-2": rf"gnu general public license{_GPL_VERSION}2",
    "agpl-free": _FREE + "affero general public license",
    "lgpl-free": _FREE + "lesser general public license",
    "gpl-free": _FREE + "general public license",
    "gpl-either-3": r"either version 3 of the license",
    "gpl-either-2.1": r"either version 2\.1 of the license",
    "gpl-either-2": r"either version 2 of the license",
    "mpl-2": _granted(r"mozilla public license,? (?:version |v\.? ?)?2\.0"),
    "cc-by-nc-sa-4": _granted(_CC.format("-nc-sa", "-noncommercial-sharealike")),
    "cc-by-nc-nd-4": _granted(_CC.format("-nc-nd", "-noncommercial-noderivatives")),
    "cc-by-nc-4": _granted(_CC.format("-nc", "-noncommercial")),
    "cc-by-sa-4": _granted(_CC.format("-sa", "-sharealike")),
    "cc-by-4": _granted(_CC.format("", "")),
    "unlicense": r"this is free and unencumbered software released into the public domain",
}

#: Licences and the sentences that make them, in this order. A rule takes the sentences that it matches from later rules.
RULES = [
    ("Apache-2.0", ["apache-2", "apache-terms"]),
    ("Apache-2.0", ["apache-2"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-release"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("AGPL-3.0-or-later", ["agpl-free", "gpl-either-3"]),
    ("LGPL-3.0-or-later", ["lgpl-free", "gpl-either-3"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "gpl-either-2.1"]),
    ("AGPL-3.0", ["agpl-3"]),
    ("LGPL-3.0", ["lgpl-3"]),
    ("LGPL-2.1", ["lgpl-2.1"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-either-3"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-either-2"]),
    ("GPL-3.0", ["gpl-3"]),
    ("GPL-2.0", ["gpl-2"]),
    ("MPL-2.0", ["mpl-2"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("Unlicense", ["unlicense"]),
]

#: An SPDX line names a licence or several, some with an exception: "(MIT OR Apache-2.0) AND BSD-2-Clause".
_SPDX_ID = r"\(*[a-z0-9](?:[a-z0-9.:+-]*[a-z0-9+])?\)*"
_SPDX = rf"spdx-license-identifier: *({_SPDX_ID}(?: (?-i:AND|OR|WITH) {_SPDX_ID})*+)"

#: Every licence sentence has one of these words, so only such sentences are looked at closely.
_HINT = r"(?i)licen[sc]|permission|redistribut|endorse|unencumbered|creative commons|cc by"
#: A sentence ends with a mark and white space, but not after an abbreviation, or with an empty line. Colons and semicolons stand within notices.
_SENTENCE_END = r"(?<=[.!?])(?<!\b(?i:v|ver|inc|ltd|corp|co)\.)\s+|\n\s*\n"


def _sentence_ids(sentence: Column) -> Column:
    """All identifiers of a sentence, in the order in which their words end."""
    plain = F.translate(F.regexp_replace(sentence, r"(?<![\s#*/])[#*/]*+\s[\s#*/]*+", " "), "“”‘’\x01\x02", "\"\"''")
    marked = reduce(lambda text, item: F.regexp_replace(text, f"(?i){item[1]}", f"$0\x01{item[0]}\x02"), SENTENCES.items(), plain)
    marked = F.regexp_replace(marked, f"(?i){_SPDX}", "$0\x01spdx-id: $1\x02")
    return F.regexp_extract_all(marked, F.lit("\x01([^\x02]*)\x02"), F.lit(1))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``sentences`` known from licences in the order of the text, and the ``licenses`` that they make.

    A licence is listed once for each time it is found, in the order of RULES. Its
    sentences have to follow each other, with only unknown sentences between
    them. Those that SPDX lines name come last, as they are written there.
    Sentences of no complete licence stay in ``sentences`` alone. Null and empty
    texts have neither.
    """
    parts = F.when(F.col("text").rlike(_HINT), F.filter(F.split("text", _SENTENCE_END), lambda s: s.rlike(_HINT)))
    known = docs.select("doc_id", F.coalesce(parts, F.array().cast("array<string>")).alias("parts"))
    known = known.select("doc_id", F.flatten(F.transform("parts", _sentence_ids)).alias("sentences"))
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{s}>" for s in sentences)).alias("sequence")) for name, sentences in RULES))

    def apply(done: Column, rule: Column) -> Column:
        left = F.replace(done["left"], rule["sequence"], F.lit("|"))
        times = (F.length(done["left"]) - F.length(left)) / (F.length(rule["sequence"]) - 1)
        return F.struct(left.alias("left"), F.concat(done["found"], F.array_repeat(rule["name"], times.cast("int"))).alias("found"))

    sequence = F.array_join(F.transform("sentences", lambda name: F.concat(F.lit("<"), name, F.lit(">"))), "")
    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("found"))
    named = F.transform(F.filter("sentences", lambda name: name.startswith("spdx-id: ")), lambda name: F.split(F.regexp_replace(name, "^spdx-id: |[()]", ""), " (?:AND|OR) "))
    found = F.concat(F.aggregate(rules, start, apply, lambda done: done["found"]), F.flatten(named))
    licenses = F.when(F.size("sentences") > 0, found).otherwise(F.array().cast("array<string>"))
    return known.select("doc_id", "sentences", licenses.alias("licenses"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
