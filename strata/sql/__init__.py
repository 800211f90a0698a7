"""Reference SQL (DuckDB dialect) stating what each query returns, used by the tests.

``warehouse.sql`` defines the silver and gold layers as common table expressions over the raw
tables (registered as views under their own names); each ``<query>.sql`` holds the final query on
top of them, optionally starting with further ``WITH`` definitions of its own.
"""

from importlib import resources

AS_OF = "2025-01-01"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "warehouse.sql")


def reference_sql(name: str) -> str:
    """The complete statement for ``name``: the warehouse CTEs followed by the query."""
    ctes = _read("warehouse").strip().rstrip(",")
    body = _read(name).strip().rstrip(";")
    if body[:4].upper() == "WITH":
        own = body[4:].lstrip()
        recursive = "RECURSIVE " if own[:10].upper() == "RECURSIVE " else ""
        return f"WITH {recursive}{ctes},\n{own[len(recursive):]}"
    return f"WITH {ctes}\n{body}"
