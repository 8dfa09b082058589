"""Tests that queries with a SQL equivalent return exactly the same rows as that SQL in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from musterline.llm import queries, statements
from tests.llm.support import DOCUMENT_SCHEMA, make_edge_case_documents

SQL_BY_QUERY = {
    queries.quality_verdicts: statements.QUALITY_VERDICTS,
    queries.archived_pages: statements.ARCHIVED_PAGES,
    queries.without_boilerplate: statements.WITHOUT_BOILERPLATE,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [row for row in make_edge_case_documents() if len(row[1] or "") < 10_000]
    rows += [(100 + n, f"{'é' * 500}\n footer", None, None) for n in range(5)]
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    pages = docs.select(["doc_id", "source", "text"]).rename_columns(
        ["page_id", "url", "html"]
    )
    pq.write_table(docs, corpus_dir / "documents.parquet")
    pq.write_table(pages, corpus_dir / "pages.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("corpus", ["medium_export", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(
                str(Path(corpus_dir, f"{table}.parquet"))
            ).create_view(table)
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    actual = query(spark, corpus_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert sorted(map(repr, actual.to_pylist())) == sorted(
        map(repr, expected.to_pylist())
    )
