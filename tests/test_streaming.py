"""Tests that streaming results match batch results regardless of batching, replays or restarts."""

import os

import pyarrow.parquet as pq
import pytest
from musterline.streaming.memberships import LiveMemberships, stream_memberships
from musterline.streaming.rollup import (
    LiveAbsenceAlerts,
    LiveRollup,
    stream_absence_alerts,
)
from musterline.streaming.tallies import (
    LiveGroupTotals,
    LiveRefreshWindows,
    LiveUnitHeadcounts,
)
from tests.support import (
    ANN,
    BEN,
    EARLY_GROUP,
    LATE,
    LATE_GROUP,
    REGULAR,
    Sample,
    to_sorted_rows,
    make_two_service_sample,
    week,
    write_rows,
)

STREAMS = {
    "stream_rollup_attendance": (LiveRollup, ["attendance"]),
    "stream_absence_alerts": (LiveAbsenceAlerts, ["attendance"]),
    "stream_group_totals": (LiveGroupTotals, ["attendance"]),
    "stream_refresh_windows": (LiveRefreshWindows, ["attendance"]),
    "stream_unit_headcounts": (LiveUnitHeadcounts, ["attendance", "group_headcount"]),
    "stream_memberships": (LiveMemberships, ["person", "custom_field_value"]),
}


def test_late_arriving_present_mark_retracts_absence_alert(spark, tmp_path, output):
    source_dir = tmp_path / "source"
    sample = make_two_service_sample()
    for week_index in range(4):
        sample.mark(ANN, EARLY_GROUP, 0, week(week_index)).mark(
            BEN, LATE_GROUP, None, week(week_index)
        )
    source = sample.write(source_dir)
    assert to_sorted_rows(stream_absence_alerts(spark, source, output)) == [
        (1, ANN, None, 4),
        (1, BEN, None, 4),
    ]
    Sample().mark(ANN, LATE_GROUP, 1, week(1)).mark(BEN, EARLY_GROUP).write(
        source_dir, "late"
    )
    assert to_sorted_rows(stream_absence_alerts(spark, source, output)) == [
        (1, BEN, week(0), 3)
    ]


@pytest.mark.parametrize("batches", [1, 2])
def test_person_update_moves_or_removes_memberships(spark, tmp_path, output, batches):
    source_dir = tmp_path / "source"
    source = make_two_service_sample().write(source_dir)
    os.utime(source_dir / "person.parquet" / "rows.parquet", (1e9, 1e9))
    if batches == 2:
        stream_memberships(spark, source, output)
    Sample().person(ANN, LATE, REGULAR).person(BEN, None, REGULAR).write(
        source_dir, "edits"
    )
    memberships = stream_memberships(spark, source, output)
    assert to_sorted_rows(memberships, "person_id", "group_id", "status_label") == [
        (ANN, EARLY_GROUP, "Other Unit"),
        (ANN, LATE_GROUP, "Regular"),
    ]


def test_micro_batch_does_not_rewrite_other_date_partitions(spark, tmp_path, output):
    source_dir = tmp_path / "source"
    source = make_two_service_sample().mark(ANN, EARLY_GROUP, 0).write(source_dir)
    LiveRollup(spark, source, output).run()
    for week_index in range(1, 5):
        marks = Sample().mark(ANN, EARLY_GROUP, 1, week(week_index)).rows["attendance"]
        write_rows(source_dir, "attendance", marks, f"week {week_index}")
    table = LiveRollup(spark, source, output, files_per_batch=1)
    assert table.run().count() == 5
    assert (
        len(table.store.folders(table.name)) == 5
        and table.store.unlisted_folders() == []
    )


@pytest.mark.parametrize("file", ["rows", "second"])
def test_stream_fails_on_file_with_missing_column(spark, tmp_path, output, file):
    source = make_two_service_sample().mark(ANN, EARLY_GROUP).write(tmp_path)
    marks = pq.read_table(tmp_path / "attendance.parquet").rename_columns(
        {"present": "came"}
    )
    pq.write_table(marks, tmp_path / "attendance.parquet" / f"{file}.parquet")
    with pytest.raises(Exception, match="attendance.present is missing"):
        LiveRollup(spark, source, output).run()


def test_running_stream_processes_new_files(spark, tmp_path, output):
    source_dir = tmp_path / "source"
    table = LiveRollup(
        spark,
        make_two_service_sample().mark(ANN, EARLY_GROUP, 0).write(source_dir),
        output,
    )
    query = table.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert to_sorted_rows(table.store.read(table.name), "present") == [(0,)]
        Sample().mark(ANN, LATE_GROUP).write(tmp_path / "incoming", "more")
        relative_path = "attendance.parquet/more.parquet"
        (source_dir / relative_path).hardlink_to(tmp_path / "incoming" / relative_path)
        query.processAllAvailable()
        assert to_sorted_rows(table.store.read(table.name), "present") == [(1,)]
    finally:
        query.stop()
