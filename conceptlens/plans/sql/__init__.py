"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it restates and reads the corpus tables as
views of the same names. The tests run both and compare the rows.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file beside this module."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
