"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``<query>.sql`` file sits beside the operator module of its query and
reads the stored tables as views named after them.  Tests compare each query
with its reference SQL.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent / "operators"


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_ROOT.glob("*/*.sql"))}
