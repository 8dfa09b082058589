"""Tests that a thorough refresh fingerprints only the tables whose checksums have changed."""

from unittest import mock

from musterline.plans import refresh
from tests.support import (
    ANN,
    EARLY_GROUP,
    Sample,
    to_sorted_rows,
    make_two_service_sample,
)


def test_unchanged_marks_are_not_repacked(spark, tmp_path, output):
    source_dir = tmp_path / "source"
    source = make_two_service_sample().mark(ANN, EARLY_GROUP).write(source_dir)

    def refresh_and_list_jobs() -> list[tuple]:
        return to_sorted_rows(
            refresh.refresh(spark, source, output, thorough=True).where("ran"), "job"
        )

    assert refresh_and_list_jobs() == [("members",), ("rollup",)]
    with mock.patch.object(
        refresh, "to_sheets", wraps=refresh.to_sheets
    ) as to_sheets_spy:
        Sample().group_count(EARLY_GROUP, 5).write(source_dir, "count")
        assert (
            refresh_and_list_jobs() == [("rollup",)] and to_sheets_spy.call_count == 0
        )
        Sample().mark(ANN, EARLY_GROUP).write(source_dir, "repeat")
        assert refresh_and_list_jobs() == [] and to_sheets_spy.call_count == 1
