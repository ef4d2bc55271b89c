"""Reference SQL (DuckDB dialect) for the queries whose result can be stated exactly.

Each statement reads the study tables as views named after them and returns the query's
columns. The statements live in ``.sql`` files beside this module, one per query.
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _load() -> dict[str, str]:
    out = {}
    if os.path.isdir(_HERE):
        for f in sorted(os.listdir(_HERE)):
            if f.endswith(".sql"):
                with open(os.path.join(_HERE, f)) as fh:
                    out[f[:-4]] = fh.read()
    return out


ORACLES = _load()
