"""Reference SQL: each query restated in plain SQL over the raw tables.

Every ``<query>.sql`` file sits beside the code of its query.  The files use
the shared relations ``clean_tasks``, ``clean_checkins`` and ``roster``
(defined once, beside the cleaning code) and the raw tables by name; the
loader prepends the shared relations a query mentions as CTEs.  The SQL is
written for DuckDB with the raw tables registered as views, and serves as an
independent statement of each result for tests.
"""

from __future__ import annotations

import os
import re

_ROOT = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = ["operators", "plans", "sources", "streaming"]
SHARED = ["roster", "clean_tasks", "clean_checkins"]


def _find(name: str) -> str:
    for folder in _FOLDERS:
        path = os.path.join(_ROOT, folder, f"{name}.sql")
        if os.path.exists(path):
            return path
    raise KeyError(name)


def _read(name: str) -> str:
    with open(_find(name), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";").strip()


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    names = []
    for folder in _FOLDERS:
        base = os.path.join(_ROOT, folder)
        if os.path.isdir(base):
            names += [f[:-4] for f in os.listdir(base) if f.endswith(".sql") and f[:-4] not in SHARED]
    return sorted(names)


def reference_sql(name: str) -> str:
    """The full SQL text of query ``name``, shared relations included."""
    body = _read(name)
    needed = [rel for rel in SHARED if re.search(rf"\b{rel}\b", body)]
    if not needed:
        return body
    ctes = ",\n".join(f"{rel} AS (\n{_read(rel)}\n)" for rel in needed)
    if re.match(r"(?is)^with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
