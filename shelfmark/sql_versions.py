"""DuckDB SQL equivalents of the jobs, run on the same tables to validate their results independently.

Each query is stored in ``sql/NAME.sql`` next to its job. A ``${part}`` placeholder expands to the common table
expressions in ``plans/sql/shared/part.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_sql_statements() -> dict[str, str]:
    """Return the rendered SQL statement for each job that has one, keyed by job name."""
    sql_dirs = (
        files(package) / "sql" for package in ("shelfmark.plans", "shelfmark.streaming")
    )
    sql_files = {
        file.name: file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }
    return {
        name.removesuffix(".sql"): _render_statement(sql_files[name])
        for name in sorted(sql_files)
    }


def _render_statement(file: Traversable) -> str:
    shared_dir = files("shelfmark.plans") / "sql" / "shared"
    template = file.read_text(encoding="utf-8").rstrip()
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _render_statement(shared_dir / f"{match[1]}.sql"),
        template,
    )
