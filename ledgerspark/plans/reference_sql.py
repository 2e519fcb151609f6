"""DuckDB statements of the ledger queries, used by the tests to check the Spark jobs.

Each ``sql/<query>.sql`` file holds the final SELECT of one query. The definitions
that the queries share are common table expressions: ``ledger_model.sql`` over the
raw feed tables, and ``report_model.sql`` over a table ``fact`` of signed
transactions, whose own rules are tested by hand-made rows.
"""

from __future__ import annotations

import re
from importlib import resources

_MODELS = ("ledger_model", "report_model")


def _read(name: str) -> str:
    return resources.files("ledgerspark.plans").joinpath("sql", f"{name}.sql").read_text()


def query_names() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    folder = resources.files("ledgerspark.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] not in _MODELS)


def reads_fact(select: str) -> bool:
    """Whether a final SELECT needs the table ``fact``, by itself or through a shared definition."""
    names = ["fact", *re.findall(r"^(\w+) AS \(", _read("report_model"), re.MULTILINE)]
    return re.search(rf"\b({'|'.join(names)})\b", select) is not None


def with_model(select: str) -> str:
    """A complete DuckDB statement: the shared definitions that it needs, followed by ``select``."""
    models = _MODELS if reads_fact(select) else _MODELS[:1]
    return "WITH\n" + ",\n".join(_read(name).rstrip() for name in models) + f"\n{select}"


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement over the raw feed tables and, for some, ``fact``."""
    return {name: with_model(_read(name)) for name in query_names()}


def raw_feed_sql() -> dict[str, str]:
    """The statements that read nothing but the raw feed tables."""
    return {name: with_model(_read(name)) for name in query_names() if not reads_fact(_read(name))}
