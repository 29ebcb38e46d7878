"""Expected-result SQL (DuckDB dialect) for the queries whose result SQL states exactly.

Each ``<query>.sql`` file reads the raw tables as views named after them and returns the
query's rows; the test suite compares the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
