"""DuckDB SQL stating the results of the plans that SQL can express exactly.

Each ``.sql`` file beside the plans is named for the query whose result it states and reads the
tables as views of their own names. The tests compare the plans with them.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def result_sql() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(_HERE)):
        if f.endswith(".sql"):
            with open(os.path.join(_HERE, f)) as fh:
                out[f[:-4]] = fh.read()
    return out
