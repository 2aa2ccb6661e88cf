"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file computes the same rows as the job of that name in
:mod:`tidemark.plans`, written for DuckDB over the tables registered as views
under their own names.  The test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
