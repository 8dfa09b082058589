"""Reference DuckDB SQL that the tests use to verify the results of selected queries."""

from __future__ import annotations

from importlib import resources


def _load_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


QUALITY_VERDICTS = _load_sql("quality_verdicts")
ARCHIVED_PAGES = _load_sql("archived_pages")
WITHOUT_BOILERPLATE = _load_sql("without_boilerplate")
