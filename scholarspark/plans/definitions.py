"""Reference definitions of the reports in DuckDB SQL.

``sql/<report>.sql`` is a naive implementation of a report, using full explodes and self-joins,
that independently validates the optimized Spark job. The files may reference the views in
``sql/views``.
"""

import re
from collections.abc import Iterable, Mapping
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def read_definitions(*folders: Path) -> dict[str, str]:
    """Return a self-contained query for each ``.sql`` file in ``folders``, keyed by file stem."""
    views = _read_sql_files(folder / "views" for folder in folders)
    return {
        name: _prepend_view_ctes(sql, views)
        for name, sql in _read_sql_files(folders).items()
    }


def inline_views(sql: str) -> str:
    """Make a query self-contained by inlining the views it uses from ``sql/views`` as CTEs."""
    return _prepend_view_ctes(sql, _read_sql_files([SQL_FOLDER / "views"]))


def _read_sql_files(folders: Iterable[Path]) -> dict[str, str]:
    files = (file for folder in folders for file in sorted(folder.glob("*.sql")))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_view_dependencies(sql: str, views: Mapping[str, str]) -> list[str]:
    """Return the views that ``sql`` depends on, directly or transitively, in topological order."""
    referenced_views = [
        relation
        for relation in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql)
        if relation in views
    ]
    return list(
        dict.fromkeys(
            view
            for name in referenced_views
            for view in [*_resolve_view_dependencies(views[name], views), name]
        )
    )


def _prepend_view_ctes(sql: str, views: Mapping[str, str]) -> str:
    ctes = ",\n".join(
        f"{name} AS (\n{views[name]})"
        for name in _resolve_view_dependencies(sql, views)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
