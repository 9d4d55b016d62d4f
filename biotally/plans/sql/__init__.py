"""Reference implementations of the jobs in plain DuckDB SQL.

``<job>.sql`` reads the input tables as views and returns timestamps as UTC wall-clock times. The
queries favour readability over performance; the tests compare each job against its query.
``{{name}}`` expands to ``shared/name.sql``, and ``{{name(x)}}`` also substitutes ``x`` for ``$1``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\((.*?)\))?\}\}")


def _expand_includes(sql: str) -> str:
    def render_include(match: re.Match) -> str:
        fragment = (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text(encoding="utf-8")
        return _expand_includes(fragment.strip().replace("$1", match[2] or ""))

    return _INCLUDE_PATTERN.sub(render_include, sql)


def load_job_sql(job_name: str) -> str:
    """Load a job's reference query with all includes expanded."""
    return _expand_includes((_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8"))


def list_sql_jobs() -> list[str]:
    """List the jobs that have a reference query. Approximate and ML jobs have none."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )
