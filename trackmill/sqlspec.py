"""Reference SQL statements, in the DuckDB dialect, for cross-checking the library's results.

Each statement is in the ``sql`` folder next to the code it describes. It references raw tables by
name and declares dependencies on other statements in a comment, optionally overriding their inputs::

    -- uses: mart_top_tracks with silver_input = upsert_tracks
"""

import re
from collections.abc import Iterable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_statement_files(extra_roots: Iterable[Path] = ()) -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    roots = (Path(__file__).parent, *extra_roots)
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def build_statement(name: str, extra_roots: Iterable[Path] = ()) -> str:
    """Build a single query for the statement ``name``, with its dependencies inlined as CTEs."""
    paths = find_statement_files(extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = paths[cte_name].read_text(encoding="utf-8")
        for directive in _USES_PATTERN.findall(sql):
            dependencies, _, overrides = directive.partition(" with ")
            for input_name, source_name in re.findall(r"(\w+) = (\w+)", overrides):
                ctes[input_name] = build_statement(source_name, extra_roots)
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
