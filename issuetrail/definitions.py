"""Reference SQL definitions of the job outputs.

Each `.sql` file in this package defines one result, favouring clarity over performance. The queries
run on DuckDB over views named after the source tables, and the tests validate the Spark jobs
against them. A file can declare dependencies on other files in a `-- uses:` line.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_query(name: str, **overrides: str) -> str:
    """Build the full query for `<name>.sql`, with its dependencies as CTEs.

    `overrides` maps a dependency name to the name of the SQL file to use instead.
    """
    ctes = ",\n".join(
        f"{step} AS (\n{sql}\n)"
        for step, sql in _load_query_steps(name, overrides).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_query_steps(name: str, overrides: dict[str, str]) -> dict[str, str]:
    (path,) = _PACKAGE_DIR.rglob(f"{overrides.get(name, name)}.sql")
    sql = path.read_text(encoding="utf-8").strip()
    steps: dict[str, str] = {}
    for dependency in ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
        steps |= _load_query_steps(dependency, overrides)
    return steps | {name: sql}
