"""Query plans over catalog tables, batch jobs and incremental runs.

Beside ``queries.py`` lies one ``<query>.sql`` file per query whose result
can be stated in SQL: the same question written for DuckDB over the same
tables, used to test the Spark plans.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The SQL text that states what query ``name`` returns.  ``{{other}}`` in a file
    stands for the text of query ``other``."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda found: reference_sql(found[1]), text)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
