"""Reference SQL for the analyses whose result can be stated exactly.

Each ``sql/<name>.sql`` file states, in DuckDB's SQL over views named after
the tables, what the analysis of the same name returns.  The files serve as
independent, sequential statements of the result to test the distributed
plans against; they are not used by the jobs themselves.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
