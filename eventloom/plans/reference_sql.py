"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file states what one job returns, in DuckDB SQL over
the stored tables registered as views under their names.  The shared
``_parsed_events.sql`` defines the decoded events and minute counts the way
the decoder does; a job file either is a plain ``SELECT`` or continues the
list of common table expressions before its final ``SELECT``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PRELUDE = "_parsed_events.sql"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    prelude = (SQL_DIR / _PRELUDE).read_text().strip()
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    # Drop the prelude's comment header; keep the CTE list.
    cte_list = "\n".join(line for line in prelude.splitlines() if not line.startswith("--"))
    joiner = "\n" if body.upper().startswith(("SELECT", "(SELECT")) else ",\n"
    return f"WITH {cte_list}{joiner}{body}"
