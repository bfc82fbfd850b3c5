"""DuckDB SQL that states what each analysis returns, one file per analysis.

Each ``<name>.sql`` reads views named after the tables (``minute_bars``,
``watchlists``, ``fills``, ``bar_lines``) and is the independent statement
the tests compare the Spark plan with.
"""

from __future__ import annotations

from importlib import resources


def result_sql() -> dict[str, str]:
    """``{analysis name: SQL text}`` for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
