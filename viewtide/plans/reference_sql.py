"""Plain-SQL statements of what some jobs return, for checking them.

Each ``<job>.sql`` beside this module states one job's result over the input
tables registered under their own names (``tracking_records``,
``location_lines``, ``event_archive``, ``tracking_envelopes``).  They are
written for DuckDB and used to test the Spark jobs, not to run them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
