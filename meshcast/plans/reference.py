"""Reference SQL (DuckDB dialect) stating what some reports return, used to test them.

Each ``sql/<name>.sql`` file is a query over views named after the stored
tables.  Files starting with ``_`` are shared preludes (a ``WITH`` list);
a query whose first line is ``-- uses: _prelude`` is appended to it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        body = fh.read()
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- uses:"):
        prelude = first.split(":", 1)[1].strip()
        with open(os.path.join(SQL_DIR, f"{prelude}.sql")) as fh:
            body = fh.read() + "\n" + body
    return body


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
