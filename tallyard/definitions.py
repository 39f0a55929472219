"""Reference implementations of the queries in plain DuckDB SQL.

The Spark code is optimized for large, skewed tables. The files in each package's ``sql`` directory
compute the same results as directly as possible, and the tests compare the two. A SQL file refers
to input tables by name and can include another file with ``${name}``.
"""

from __future__ import annotations

import re
from importlib.resources import files

PACKAGES = ("tallyard.operators", "tallyard.jobs", "tallyard.streaming")

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def load_sql_definitions(*extra_packages: str) -> dict[str, str]:
    """Return the contents of every SQL file, keyed by name, with includes expanded."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in (*PACKAGES, *extra_packages)
        for file in (files(package) / "sql").iterdir()
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE.sub(
            lambda match: f"(\n{expand_includes(match[1])})", sql_by_name[name]
        )

    return {name: expand_includes(name) for name in sorted(sql_by_name)}
