"""SQL statements of what queries return, for checking results with another engine.

Each ``<name>.sql`` file beside the operators states one query's result in
plain SQL over the source tables. ``{classified}`` stands for the
classified samples with no day limit and ``{raw}`` for both sample tables
in one shape; :func:`sql_checks` expands them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
SQL_DIR = HERE / "sql"


def _fragment(name: str) -> str:
    return (SQL_DIR / "fragments" / f"{name}.sql").read_text().strip().rstrip(";")


def expand(text: str) -> str:
    out = text
    if "{classified}" in out:
        out = out.replace("{classified}", "(" + _fragment("classified") + ")")
    if "{raw}" in out:
        out = out.replace("{raw}", "(" + _fragment("raw") + ")")
    return out.strip().rstrip(";")


def sql_checks() -> dict[str, str]:
    """Query name -> SQL text, for every query with a stated SQL result."""
    return {p.stem: expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
