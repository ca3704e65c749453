"""Reference SQL statements for the results of the jobs under their default settings.

The statements live in the `sql` directories next to the jobs and run on DuckDB, against views named
after the input tables. They favour clarity over performance, which makes them an independent
check. A header line such as `-- with: messages, segments` declares a statement's dependencies.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("claimsieve.plans", "claimsieve.streaming", "claimsieve.operators")
_DEPENDENCY_PREFIX = "-- with:"


def has_statement(name: str) -> bool:
    """Return whether a job has reference SQL. Sampling, estimation and model jobs do not."""
    return _find_sql_file(name) is not None


def load_statement(name: str) -> str:
    """Load the named statement, including all its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if not has_statement(cte_name):
            raise KeyError(f"no SQL statement is named {cte_name}")
        sql = _find_sql_file(cte_name).read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            header, sql = sql.split("\n", 1)
            for dependency in (
                header.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
            ):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return next((file for file in candidates if file.is_file()), None)
