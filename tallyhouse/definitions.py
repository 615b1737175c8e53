"""Reference SQL definitions of each query's expected output, written for DuckDB.

Each definition is named after its query and stored in the `sql` directory next to the query's
module. Definitions favor clarity over scalability, and the tests validate the Spark jobs against
them. Shared CTEs, such as `sales`, are defined in `terms.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs if the statement uses any. They require views of the feed tables."""
    shared_ctes = Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")
    cte_names = re.findall(r"^(\w+) AS \(", shared_ctes, re.MULTILINE)
    if set(cte_names).isdisjoint(re.findall(r"\w+", statement)):
        return statement
    return f"{shared_ctes}\nSELECT * FROM (\n{statement}\n)"


def sql_definition(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it has no SQL equivalent (e.g. an estimate)."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
