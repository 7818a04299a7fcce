"""Reference SQL definitions for validating the queries against an independent engine.

Each package's ``sql`` directory contains DuckDB statements that define its expected query results. They
favour clear correctness over performance. ``${name}`` expands to another definition as a subquery.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def definition_sql(name: str) -> str:
    """Return a self-contained SQL statement that computes ``name`` from the input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    dependencies = {
        match["braced"]
        for match in template.pattern.finditer(template.template)
        if match["braced"]
    }
    return template.safe_substitute(
        {dependency: f"(\n{definition_sql(dependency)})" for dependency in dependencies}
    )
