"""Load the DuckDB reference queries, stored next to each job, that compute its result independently of Spark."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "operators"


def load_crosscheck_sql(job: Callable) -> str | None:
    """Return ``<job>.sql``, which queries views named after the tables, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return expand_sql(path.read_text("utf-8")) if path.exists() else None


def expand_sql(sql: str) -> str:
    """Replace each ``${name}`` with the common table expressions in ``operators/<name>.sql``."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: expand_sql(
            (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text("utf-8")
        ),
        sql,
    ).strip()
