"""Reference SQL definitions of the jobs, written in DuckDB's dialect against the input datasets.

The definitions live in each package's `sql` directory. They favour clear correctness over scalability, and the
tests compare every job with its definition. `${name}` expands to another definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parent


def read_sql_definition(name: str, root: Path = _PACKAGE_ROOT) -> str:
    """Read `<package>/sql/<name>.sql` from `root`, falling back to the library, and expand its references."""
    paths = [*root.glob(f"*/sql/{name}.sql"), *_PACKAGE_ROOT.glob(f"*/sql/{name}.sql")]
    if not paths:
        raise KeyError(name)
    sql = paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{read_sql_definition(match.group(1), root)})",
        sql,
    )
