"""Tests for per-site boilerplate line removal, with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from musterline.llm.boilerplate import (
    drop_boilerplate_lines,
    find_boilerplate,
    url_host,
)
from tests.llm.support import LONG_TEXT, make_df, make_edge_case_documents
from tests.support import to_multiset, to_sorted_rows, settings

PAGES = [
    (1, "menu\nfirst\n\nfooter", None, "a"),
    (2, " menu\r\nsecond\n\nfooter\nmenu", None, "a"),
    (3, "menu", None, "a"),
    (4, None, None, "a"),
    (5, "menu\nrefrain\nrefrain\nrefrain", None, "b"),
    (6, "other", None, "b"),
    (7, "alone", None, "c"),
    (8, f"{LONG_TEXT}\nbanner", None, None),
    (None, "banner\n", None, None),
]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_drops_line_only_on_sites_where_it_exceeds_max_ratio(spark, threshold):
    pages = make_df(spark, PAGES)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        boilerplate = find_boilerplate(pages, max_ratio=0.5, min_pages=2)
        cleaned = drop_boilerplate_lines(pages, boilerplate, report_as="dropped")
        assert to_sorted_rows(boilerplate, "pages", "site_pages") == [(2, 2), (3, 4)]
        assert cleaned.columns == [*pages.columns, "dropped"]
        assert to_sorted_rows(cleaned, "doc_id", "text") == [
            (None, ""),
            (1, "first\n\nfooter"),
            (2, "second\n\nfooter"),
            (3, ""),
            *(row[:2] for row in PAGES[3:7]),
            (8, LONG_TEXT),
        ]
        assert cleaned.where("doc_id = 2").first().dropped == [0, 4]


def test_duplicate_pages_can_be_counted_once(spark):
    pages = make_df(spark, [*[(1, "story\nfooter")] * 5, (2, "news\nfooter")])
    for deduplicate, expected_text in ((False, ""), (True, "story")):
        boilerplate = find_boilerplate(
            pages, min_pages=2, count_copies_once=deduplicate
        )
        assert to_multiset(drop_boilerplate_lines(pages, boilerplate), "text") == {
            (expected_text,): 5,
            ("news",): 1,
        }


def test_groups_pages_by_url_host(spark):
    urls = [
        "http://A.example/1",
        "https://a.example:8/2",
        "http://b.example/",
        "not a url",
    ]
    pages = make_df(
        spark,
        [(doc_id, f"home\n{doc_id}", None, url) for doc_id, url in enumerate(urls)],
    )
    host = url_host(F.col("source"))
    cleaned = drop_boilerplate_lines(
        pages, find_boilerplate(pages, host, min_pages=2), host
    )
    assert to_sorted_rows(cleaned, "text") == [
        ("0",),
        ("1",),
        ("home\n2",),
        ("home\n3",),
    ]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_pages_without_boilerplate_are_unchanged(spark, rows):
    pages = make_df(spark, rows)
    assert to_multiset(
        drop_boilerplate_lines(pages, find_boilerplate(pages))
    ) == to_multiset(pages)
