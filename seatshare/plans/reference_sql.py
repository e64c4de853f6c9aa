"""DuckDB SQL stating what some queries return, keyed by query name.

Each statement runs over the input tables registered as views under their
table names.  The statements live in ``sql/`` beside the query code, one file
per query named after it; this module only gathers them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_all() -> dict[str, str]:
    """Every statement in ``sql/``, keyed by file stem."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ALL: dict[str, str] = load_all()
