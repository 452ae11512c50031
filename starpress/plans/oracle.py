"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file computes one query over the source tables, read
as views named after them. Files that start with ``-- star`` build on the
dimensions and facts defined in ``sql/star_prelude.sql``.
"""

from __future__ import annotations

from importlib import resources

STAR_MARKER = "-- star"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", name).read_text()


def reference_sql(query: str) -> str:
    """The complete reference statement of one query."""
    body = _read(f"{query}.sql")
    if body.startswith(STAR_MARKER):
        prelude = "\n".join(line for line in _read("star_prelude.sql").splitlines()
                            if not line.startswith("--"))
        return f"WITH {prelude}\n{body[len(STAR_MARKER):].lstrip()}"
    return body


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has a file."""
    folder = resources.files(__package__).joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir()
                   if p.name.endswith(".sql") and p.name != "star_prelude.sql")
    return {name: reference_sql(name) for name in names}
