"""Reference SQL for the jobs, in DuckDB's dialect, kept beside the jobs as a test oracle.

Each ``sql/<job>.sql`` file is a query over the raw tables registered as views by name. It
states the result directly (every combination built and ranked, every report joining the whole
fact) rather than the way the Spark jobs compute it, so the two can check each other.
``star_prelude.sql`` derives the cleaned feeds, the calendar, the dimensions and both facts.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    """Full DuckDB query for ``job``: the star prelude followed by the job's SELECT."""
    prelude = (SQL_DIR / "star_prelude.sql").read_text()
    body = (SQL_DIR / f"{job}.sql").read_text()
    return f"{prelude}\n{body}"


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star_prelude")
