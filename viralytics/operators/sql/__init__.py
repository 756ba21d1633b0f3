"""Plain SQL statements of what some queries return, used to test them.

Each ``<name>.sql`` computes the result of the query of the same name over the
tables registered as views under their own names (``submissions``,
``comments``, ``sentiment_examples``, ``stop_words``), written for DuckDB.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
