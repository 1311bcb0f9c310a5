"""Plain-SQL statements of the deterministic reports, one file per report.

Each file states in plain SQL (DuckDB dialect, raw tables as views under
their own names) what its report returns; the tests run both and compare.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def report_sql() -> dict[str, str]:
    """Report name -> SQL text."""
    out = {}
    for f in sorted(os.listdir(HERE)):
        if f.endswith(".sql"):
            with open(os.path.join(HERE, f), encoding="utf-8") as fh:
                out[f[:-4]] = fh.read()
    return out
