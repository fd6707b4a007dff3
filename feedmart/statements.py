"""Reference implementations of the queries in plain DuckDB SQL, which the tests compare results against.

A query's statement is in ``sql/<function name>.sql`` next to its module. Statements build on the shared
CTEs in ``domain/terms.sql``, assume the default settings, and favor readability over performance.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_CTE_FILE = Path(__file__).parent / "domain" / "terms.sql"


def statement_path(query: Callable) -> Path:
    """Return the path of a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def load_statement(query: Callable) -> str:
    """Load a query's reference SQL with its CTEs. The statement expects views named after the tables."""
    return prepend_ctes(statement_path(query).read_text())


def prepend_ctes(statement: str) -> str:
    """Prepend the CTEs a statement depends on. CTEs are separated by blank lines and reference only earlier ones."""
    required_ctes, combined_sql = [], statement
    for cte in reversed(_CTE_FILE.read_text().strip().split("\n\n")):
        definition = re.sub(r"--.*\n", "", cte)
        if re.search(rf"\b{definition.split()[0]}\b", combined_sql):
            required_ctes.insert(0, definition)
            combined_sql += f"\n{definition}"
    return (
        "WITH {}\nSELECT * FROM (\n{}\n)".format(
            ",\n".join(required_ctes), statement.strip()
        )
        if required_ctes
        else statement
    )
