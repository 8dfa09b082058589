"""Reference SQL statements that the tests validate query results against.

Each is named after its query and stored in the adjacent ``sql`` folder. If a result has unspecified
values, such as generated ids or estimates, ``sql/partial`` covers the rest of it. All are written
for DuckDB, read views named after the tables, and may use the CTEs defined in ``terms.sql``. They
are meant to be obviously correct rather than fast, and no job runs them.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("musterline.plans", "musterline.reports", "musterline.streaming")


def _read_resource(package: str, path: str) -> str:
    return (resources.files(package) / path).read_text(encoding="utf-8")


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs from ``terms.sql`` to a statement."""
    return f"{_read_resource('musterline', 'terms.sql')}SELECT * FROM (\n{statement}\n)"


def load_package_statements(package: str) -> dict[str, str]:
    """Load the reference SQL for one package's queries, keyed by query name."""
    filenames = sorted(
        entry.name for entry in (resources.files(package) / "sql").iterdir()
    )
    return {
        filename.removesuffix(".sql"): with_shared_ctes(
            _read_resource(package, f"sql/{filename}")
        )
        for filename in filenames
        if filename.endswith(".sql")
    }


def load_library_statements() -> dict[str, str]:
    """Load the reference SQL for every query that has it, keyed by query name."""
    return {
        name: sql
        for package in PACKAGES
        for name, sql in load_package_statements(package).items()
    }


def load_partial_statement(subpackage: str, name: str) -> str:
    """Load a reference statement from ``sql/partial``."""
    return with_shared_ctes(
        _read_resource(f"musterline.{subpackage}", f"sql/partial/{name}.sql")
    )
