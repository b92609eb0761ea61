"""SQL for DuckDB stating the expected result of a query, one file per query in ``plans/sql``.

Each file states a query's result over the input tables registered as views under their names. The
tests run both engines on the same tables and compare the results as multisets.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in ``plans/sql``."""
    folder = resources.files("logloom.plans") / "sql"
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in sorted(folder.iterdir(), key=lambda e: e.name) if entry.name.endswith(".sql")}
