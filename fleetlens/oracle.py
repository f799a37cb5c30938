"""Reference SQL for the queries, as independent statements of their results.

Each ``<query>.sql`` file beside a query's code states in plain SQL what the
query returns, over views named after the tables. The tests run them on
DuckDB and compare with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """Map query name to reference SQL text."""
    out = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
