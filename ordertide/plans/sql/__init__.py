"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside this module computes the same result as the
job of that name, written independently over the raw tables (registered as
views under their own names).  Tests run it on DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
