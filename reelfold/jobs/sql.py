"""Load the reference SQL that defines each job's expected result."""

import re
from pathlib import Path

_JOBS_DIR = Path(__file__).parent


def list_sql_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(path.stem for path in _JOBS_DIR.rglob("*.sql"))


def load_sql(name: str) -> str:
    """Load the DuckDB statement in `<name>.sql` and expand its placeholders."""
    (path,) = _JOBS_DIR.rglob(f"{name}.sql")
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(text: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", text)
