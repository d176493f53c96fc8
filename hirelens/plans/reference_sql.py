"""DuckDB statements stating what each query returns, kept as ``sql/<query>.sql``.

They read the input tables under their own names (``rental_txns``,
``fleet_vehicles``, ``rental_locations``, ``renters``) and serve as an
independent statement of each query's result for tests.  Results of queries
that publish, stream or merge equal those of the batch queries they build
on, so their statements include the batch statements.  Files named with a
leading underscore hold parts that several statements share.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


_INCLUDE = re.compile(r"@@([a-z_]+)@@")


def sql_for(name: str) -> str:
    """The statement for ``name``."""
    return expand((SQL_DIR / f"{name}.sql").read_text())


def expand(text: str) -> str:
    """``text`` with each ``@@name@@`` replaced by that statement as a subquery."""
    return _INCLUDE.sub(lambda m: "(" + sql_for(m.group(1)) + ")", text)


def all_sql() -> dict[str, str]:
    return {n: sql_for(n) for n in names()}
