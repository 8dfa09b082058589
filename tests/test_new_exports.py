"""Tests that recurring jobs pick up inserts, updates and deletes in the export since their last run."""

import pytest

from musterline.cli import main
from musterline.errors import JobPreconditionError
from musterline.plans.backport import backport_unit_history
from musterline.plans.rollup import regenerate_unit_headcounts
from musterline.plans.setup import create_attendance_groups
from musterline.plans.teardown import purge_group_attendance
from musterline.sources.warehouse import GROUP_MARKS, open_warehouse
from musterline.streaming.installation import stream_installed_tables
from musterline.streaming.tallies import stream_group_totals
from tests.support import (
    ANN,
    BEN,
    EARLY,
    EARLY_GROUP,
    LATE,
    LATE_GROUP,
    REGULAR,
    Sample,
    to_sorted_rows,
    stopped_at,
    make_two_service_sample,
    week,
)


def test_weekly_jobs_and_streams_apply_new_data_after_install(spark, tmp_path, output):
    source_dir = tmp_path / "source"
    sample = Sample().unit(EARLY, "Early").status(REGULAR, "person", "Regular")
    source = (
        sample.person(ANN, EARLY, REGULAR)
        .mark(ANN, 0)
        .unit_count(EARLY, 4)
        .write(source_dir)
    )
    path_args = ["--input", source, "--output", output]
    assert main(["install_all_steps", *path_args]) == 0
    installed = open_warehouse(spark, source, output, reads=())
    [(group_id,)] = to_sorted_rows(installed.tables().grp, "group_id")

    new_data = Sample().person(BEN, EARLY, REGULAR).mark(BEN, group_id, 1, week(1))
    new_data.group_count(group_id, 7, week(1)).write(source_dir, "next week")
    for command in ("regenerate_memberships", "regenerate_unit_headcounts"):
        assert main([command, *path_args]) == 0
    warehouse = open_warehouse(spark, source, output, reads=())
    assert to_sorted_rows(warehouse.tables().membership, "person_id") == [
        (ANN,),
        (BEN,),
    ]
    assert to_sorted_rows(warehouse.tables().unit_headcount, "headcount") == [
        (4,),
        (7,),
    ]
    assert warehouse.folders(GROUP_MARKS) == installed.folders(GROUP_MARKS)
    assert to_sorted_rows(stream_group_totals(spark, source, output), "group_id") == [
        (group_id,)
    ]

    Sample().mark(103, group_id, 1, week(2)).group_count(group_id, 9, week(2)).write(
        source_dir, "marks"
    )
    stream_installed_tables(spark, source, output)
    Sample().person(103, EARLY, REGULAR).mark(ANN, group_id, 0).write(
        source_dir, "person and correction"
    )
    with stopped_at("unit_headcount"):
        stream_installed_tables(spark, source, output)
    assert to_sorted_rows(stream_installed_tables(spark, source, output)) == [
        (1, 1, 3, 3, 3, 2, 2, 7 + 9)
    ]


def test_inserted_updated_and_deleted_marks_override_backported_marks(
    spark, tmp_path, output, caplog
):
    before = make_two_service_sample()
    after = make_two_service_sample()
    for week_index in range(4):
        before.mark(ANN, 0, 1, week(week_index))
    for week_index in range(1, 4):
        before.mark(ANN, EARLY_GROUP, 0, week(week_index))
    backport_unit_history(spark, before.write(tmp_path / "before"), output)

    after.mark(ANN, EARLY_GROUP, 0, week(0)).mark(ANN, EARLY_GROUP, 0, week(1))
    source = after.mark(ANN, EARLY_GROUP, None, week(2)).write(tmp_path / "after")
    assert (
        "attendance" in open_warehouse(spark, source, output, reads=()).tables_to_read()
    )
    assert "attendance lacks changes of the export" in caplog.text
    warehouse = open_warehouse(spark, source, output)
    marks = to_sorted_rows(warehouse.tables().attendance, "meet_date", "present")
    assert marks == [(week(0), 0), (week(1), 1), (week(2), None)]
    assert open_warehouse(spark, source, output).version == warehouse.version


def test_headcounts_exclude_purged_marks_and_include_later_marks(
    spark, tmp_path, output
):
    source_dir = tmp_path / "source"
    warehouse = open_warehouse(
        spark,
        make_two_service_sample().mark(ANN, EARLY_GROUP).write(source_dir),
        output,
    )
    purge_group_attendance(spark, warehouse)
    Sample().mark(BEN, LATE_GROUP).group_count(LATE_GROUP, 2).write(source_dir, "later")
    estimates_df = regenerate_unit_headcounts(spark, warehouse)
    assert to_sorted_rows(estimates_df, "unit_id", "headcount") == [(LATE, 2)]


def test_rejects_export_that_reuses_generated_id(spark, tmp_path, output):
    source_dir = tmp_path / "source"
    source = Sample().unit(EARLY, "Early").write(source_dir)
    [(group_id,)] = to_sorted_rows(
        create_attendance_groups(spark, source, output), "group_id"
    )
    Sample().group(group_id, "Choir").write(source_dir, "later")
    with pytest.raises(JobPreconditionError, match="gives another row of grp the id"):
        open_warehouse(spark, source, output)
