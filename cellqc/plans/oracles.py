"""Reference SQL for the jobs whose result is exactly defined.

Each ``sql/<name>.sql`` file states, in DuckDB's dialect over the input tables
registered as views under their own names, what the job of that name returns.
Files may start with ``WITH /*common*/``; the marker expands to the shared
definitions of the gathered dataset in ``sql/common.sql``. Tests run each
statement in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
COMMON_MARKER = "/*common*/"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The reference SQL statement of job ``name``, with shared definitions expanded."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if COMMON_MARKER in body:
        common = _strip_comments((SQL_DIR / "common.sql").read_text()).strip()
        body = body.replace(COMMON_MARKER, common)
    return body


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "common")
