"""Reference SQL for the jobs, one file per job in ``sql/``.

Each file states in DuckDB SQL, over the raw tables registered as views under their own
names, what the job of the same name returns. Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("cardmart.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
