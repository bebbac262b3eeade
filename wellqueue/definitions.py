"""Reference SQL definitions of the query results.

Each package has one ``sql/<name>.sql`` file per result, in DuckDB's dialect and written for clarity
rather than scale. The tests validate the Spark jobs against them. A file may contain three placeholders:

``{{run_time}}``
    the run time, as a timestamp literal;
``{{name}}``
    another definition, as a subquery;
``{{name - 2}}``
    another definition, with the run time moved back that many days.
"""

import re
from datetime import datetime, timedelta
from pathlib import Path

from wellqueue.alerts.runs import DEFAULT_RUN_TIME

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_PLACEHOLDER = re.compile(r"\{\{(\w+)(?: - (\d+))?\}\}")


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _SQL_FILES


def load_sql_definition(name: str, run_time: datetime = DEFAULT_RUN_TIME) -> str:
    """Load the SQL definition for ``name`` with all placeholders resolved."""
    return render_sql(_SQL_FILES[name].read_text(encoding="utf-8"), run_time)


def render_sql(sql: str, run_time: datetime = DEFAULT_RUN_TIME) -> str:
    """Substitute the placeholders in ``sql``."""

    def resolve_placeholder(match: re.Match) -> str:
        name, days_earlier = match.groups(default="0")
        if name == "run_time":
            return f"TIMESTAMP '{run_time}'"
        return f"(\n{load_sql_definition(name, run_time - timedelta(days=int(days_earlier)))})"

    return _PLACEHOLDER.sub(resolve_placeholder, sql)
