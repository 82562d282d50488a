"""Reference SQL (DuckDB dialect) stating what some queries return.

One ``<query>.sql`` file per query, written against the tables registered as
views under their own names. Tests compare each query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of this folder."""
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
