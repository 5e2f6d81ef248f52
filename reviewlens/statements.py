"""SQL statements (DuckDB dialect) that state what some jobs return, over the tables as views.

Each statement lives in ``plans/sql/<job>.sql`` beside the job code and is
used by the tests to check the Spark job row for row.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    folder = resources.files("reviewlens.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
