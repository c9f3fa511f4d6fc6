"""Reference implementations of the jobs in plain DuckDB SQL.

The statements live in the `sql` directories next to the jobs. They favor clarity over speed, use
the jobs' default parameters, and provide the expected results for the tests. A statement can select
from another by its file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load the text of every SQL statement, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def build_definition_sql(name: str) -> str:
    """Build a single query over the input tables, with the statement's dependencies as CTEs."""
    ctes = (
        f"{cte} AS MATERIALIZED (\n{statements()[cte]}\n)"
        for cte in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    table_refs = re.findall(r"(?:FROM|JOIN)\s+(\w+)", statements()[name])
    dependencies = [
        dep
        for ref in table_refs
        if ref in statements()
        for dep in _resolve_dependencies(ref)
    ]
    return list(dict.fromkeys([*dependencies, name]))
