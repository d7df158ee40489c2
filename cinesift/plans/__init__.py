"""Job functions: each takes ``(spark, root)`` where ``root`` is a folder of
catalog tables, and returns the result of one named analysis.

Next to the job modules lie ``.sql`` files: the same analysis written as plain
SQL over the tables (registered as views under their names). Tests run both
and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """The SQL statement of the analysis ``name``; where it says ({other}), another one's follows."""
    return re.sub(r"\(\{(\w+)\}\)", lambda found: f"({sql_text(found[1])})", (_HERE / f"{name}.sql").read_text())


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
