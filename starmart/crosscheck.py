"""Independent reference implementations of the jobs in DuckDB SQL.

`<job>.sql` sits next to the job's module and defines the expected output under default settings,
written for clarity rather than scale. It may use the shared subqueries in `crosscheck.sql`. The
tests run both implementations and compare the rows.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_expected_sql(job: Callable) -> str | None:
    """Return the job's DuckDB query over views named after the feeds, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        prepend_shared_subqueries(sql_path.read_text("utf-8"))
        if sql_path.exists()
        else None
    )


def prepend_shared_subqueries(query: str) -> str:
    """Prepend the shared subqueries so that the query can run standalone."""
    shared_sql = Path(__file__).with_suffix(".sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query}\n)"
