"""Reference SQL queries that define the expected output of each job.

Each package's ``sql`` folder holds DuckDB queries written for clarity rather than scale. The tests validate
the Spark jobs against these queries. A query reads the exported tables as views of the same name, and can
reference another query with a ``{name}`` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_query(name: str) -> str:
    """Load a reference query, recursively expanding placeholders into subqueries."""
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{load_query(match[1])})",
        SQL_FILES[name].read_text(),
    )
