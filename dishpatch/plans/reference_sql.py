"""Reference SQL for DuckDB, one ``.sql`` file per job in ``sql/``.

Each file states what a job returns as a plain SQL query over the raw
tables registered as views under their own names. Tests run it in DuckDB
and compare with the Spark job; the Spark jobs do not use it.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """Map job name to its reference SQL text."""
    folder = resources.files("dishpatch.plans") / "sql"
    out: dict[str, str] = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
