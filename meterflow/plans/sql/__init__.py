"""DuckDB statements that state what some queries return, used to test them.

Each `<query>.sql` file beside this module reads the input tables as views
named after them and returns the query's rows.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Every statement by query name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
