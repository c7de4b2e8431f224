"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is DuckDB SQL over the input tables registered
as views under their own names, computing what the job of the same name
returns, by brute force where that is simplest (an all-pairs join for the
exact counts).  The tests compare each job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every bundled SQL file."""
    folder = resources.files("farpoint.plans").joinpath("sql")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
