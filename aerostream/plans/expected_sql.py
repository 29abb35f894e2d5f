"""SQL that states the expected result of a job independently of Spark.

The ``sql`` folder holds one file per result, written for DuckDB over the
same tables registered as views under their table names.  A file may include
another one by naming it in braces, ``{typed_flight_records}``; the text is
substituted as a sub-query.  Tests run these statements and compare them
with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def load(name: str) -> str:
    """The statement in ``sql/<name>.sql`` with its includes substituted."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return _INCLUDE.sub(lambda m: load(m.group(1)), body).strip()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
