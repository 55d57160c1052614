"""Reference SQL for DuckDB: each query's result stated independently of its Spark plan.

A file ``NAME.sql`` computes what query ``NAME`` returns, over views named after the landed
tables. Shared steps (parsed news, typed bars) are fragments ``_PART.sql`` spliced in where a
file writes ``@PART``. The SQL uses DuckDB's own tools (``ASOF JOIN``, ``QUALIFY``, recursive
CTEs), so it is a check of the Spark plans rather than a copy of them. Session time zone must
be UTC on both sides.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _part(name: str) -> str:
    return (_HERE / f"_{name}.sql").read_text().strip()


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name`` with its shared fragments spliced in."""
    text = (_HERE / f"{name}.sql").read_text()
    for _ in range(3):
        text = re.sub(r"@([a-z_]+)", lambda m: _part(m.group(1)), text)
    return text.strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
