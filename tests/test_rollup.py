"""Tests for backport, rollup, headcount estimates and rollback, using hand-computed results."""

import pytest

from musterline import Export, Rules
from musterline.errors import JobPreconditionError
from musterline.plans.backport import backport_headcounts, backport_unit_history
from musterline.plans.rollup import (
    regenerate_unit_attendance,
    regenerate_unit_headcounts,
    undo_rollup,
)
from musterline.plans.safety_copies import (
    BEFORE_ROLLUP,
    keep_safety_copies,
    read_backup,
)
from musterline.reports.headcounts import unit_headcount_explained
from musterline.reports.migration import rollup_drift
from musterline.sources.warehouse import GROUP_MARKS, open_warehouse
from tests.support import (
    ANN,
    BEN,
    EARLY,
    EARLY_GROUP,
    LATE_GROUP,
    SUNDAY,
    Sample,
    to_multiset,
    to_sorted_rows,
    stopped_at,
    make_two_service_sample,
    week,
)


def test_unit_headcount_is_attendees_plus_total_daily_extras(spark, tmp_path):
    sample = Sample().unit(1, "Dawn").unit(2, "Noon").unit(3, "Dusk")
    sample.group(11, "Dawn Attendance").group(12, "Noon Attendance").group(
        13, "Dusk Attendance"
    )
    for unit_id, person_count in {1: 70, 2: 25, 3: 10}.items():
        for person_id in range(unit_id * 100, unit_id * 100 + person_count):
            sample.person(person_id, unit_id).mark(person_id, 10 + unit_id)
    for visitor_id in (200, 201, 300):
        sample.mark(visitor_id, 11)
    sample.group_count(11, 80).group_count(12, 24).group_count(13, 15)
    sample.group(14, "Sunday Class").mark(100, 14).group_count(14, 30)

    report_df = unit_headcount_explained(spark, sample.write(tmp_path))
    assert to_sorted_rows(
        report_df, "unit_id", "total_present", "sum_explained", "headcount"
    ) == [
        (1, 70, "7+-1+5", 81),
        (2, 25, "7+-1+5", 36),
        (3, 10, "7+-1+5", 21),
    ]


def test_rollup_counts_presence_in_any_group_and_treats_null_as_absent(spark, tmp_path):
    sample = (
        make_two_service_sample()
        .mark(ANN, EARLY_GROUP, 0)
        .mark(ANN, LATE_GROUP, 1, checkin=9)
    )
    sample.mark(BEN, LATE_GROUP, None).mark(BEN, 0, 1).mark(BEN, 0, 1, week(1))
    sample.group(13, "Sundays and Wednesdays", days=9).mark(BEN, 13)
    marks_df = regenerate_unit_attendance(spark, sample.write(tmp_path)).where(
        "group_id = 0"
    )
    assert to_sorted_rows(marks_df, "person_id", "present", "checkin_id") == [
        (ANN, 1, None),
        (BEN, 0, None),
    ]


def test_rollup_includes_nominated_groups(spark, tmp_path):
    source = (
        make_two_service_sample()
        .group(13, "Youth", days=32)
        .mark(BEN, 13)
        .write(tmp_path)
    )
    export = Export(spark, source, Rules(nominated_groups=("Youth",)))
    marks_df = regenerate_unit_attendance(spark, export)
    assert to_sorted_rows(marks_df, "group_id", "present") == [(0, 1), (13, 1)]


def test_extras_of_all_groups_rule_includes_sunday_groups(spark, tmp_path):
    source = (
        make_two_service_sample()
        .group(13, "Class")
        .mark(ANN, 13)
        .group_count(13, 6)
        .write(tmp_path)
    )
    assert unit_headcount_explained(spark, source).isEmpty()
    export = Export(spark, source, Rules(extras_of_all_groups=True))
    assert to_sorted_rows(
        unit_headcount_explained(spark, export), "sum_extras", "headcount"
    ) == [(5, 6)]


def test_backport_only_uncounted_rule_skips_meetings_with_headcount(spark, tmp_path):
    sample = make_two_service_sample().group_count(EARLY_GROUP, 5).unit_count(EARLY, 6)
    source = sample.unit_count(EARLY, 7, week(1)).write(tmp_path)
    headcounts_df = backport_headcounts(
        spark, Export(spark, source, Rules(backport_only_uncounted=True))
    )
    assert to_sorted_rows(headcounts_df, "headcount", "copied") == [
        (5, False),
        (7, True),
    ]


def test_backport_rejects_invalid_present_value(spark, tmp_path):
    with pytest.raises(Exception, match="other than 0, 1 and null"):
        backport_unit_history(
            spark, make_two_service_sample().mark(ANN, LATE_GROUP, 2).write(tmp_path)
        )


def test_mark_with_null_group_is_preserved_and_backed_up(spark, tmp_path, output):
    warehouse = open_warehouse(
        spark, make_two_service_sample().mark(ANN, None).write(tmp_path), output
    )
    backport_unit_history(spark, warehouse)
    assert to_sorted_rows(regenerate_unit_attendance(spark, warehouse), "group_id") == [
        (None,)
    ]
    assert to_sorted_rows(
        read_backup(warehouse, BEFORE_ROLLUP, "attendance"), "group_id"
    ) == [(None,)]


def test_rollup_handles_sparse_person_ids(spark, tmp_path):
    person_ids = [-(2**63), -1, 2**63 - 1, *(i * 1_000_003 for i in range(130))]
    sample = make_two_service_sample()
    for person_id in person_ids:
        sample.mark(person_id, EARLY_GROUP, person_id % 2)
    marks_df = regenerate_unit_attendance(spark, sample.write(tmp_path)).where(
        "group_id = 0"
    )
    assert to_sorted_rows(marks_df, "person_id", "present") == sorted(
        (x, x % 2) for x in person_ids
    )


def test_rollup_groups_can_be_overridden_per_tenant(spark, tmp_path):
    sample = Sample()
    for sample.tenant in (1, 2):
        sample.group(13, "Class").group(14, "Youth", days=32).mark(ANN, 13).mark(
            BEN, 14
        )
    tenant_groups_df = spark.sql("SELECT 2 AS tenant_id, 14 AS group_id")
    export = Export(
        spark, sample.write(tmp_path), Rules(tenant_groups=tenant_groups_df)
    )
    marks_df = regenerate_unit_attendance(spark, export).where("group_id = 0")
    assert to_sorted_rows(marks_df, "tenant_id", "person_id") == [(1, ANN), (2, BEN)]


def test_rollup_is_idempotent_and_undo_restores_input(spark, odd_export, output):
    warehouse = open_warehouse(spark, odd_export, output)
    source = warehouse.source
    estimates = to_multiset(regenerate_unit_headcounts(spark, warehouse))
    backup_table = f"{GROUP_MARKS}_{BEFORE_ROLLUP}"
    marks = to_multiset(warehouse.tables().attendance)
    backup_dirs = warehouse.folders(backup_table)
    drift_df = rollup_drift(spark, warehouse.tables())
    assert set(to_multiset(drift_df, "differing", "only_stored", "only_derived")) == {
        (0, 0, 0)
    }

    assert to_multiset(regenerate_unit_headcounts(spark, warehouse)) == estimates
    assert to_multiset(warehouse.tables().attendance) == marks
    assert (
        warehouse.folders(backup_table) == backup_dirs and GROUP_MARKS not in warehouse
    )
    assert to_multiset(
        read_backup(warehouse, BEFORE_ROLLUP, "attendance")
    ) == to_multiset(source.attendance)

    undo_rollup(spark, warehouse)
    for table in ("attendance", "unit_headcount"):
        assert set(to_multiset(warehouse.tables()[table])) == set(
            to_multiset(source[table])
        )


def test_marks_and_headcounts_are_committed_atomically(spark, tmp_path, output):
    source = (
        make_two_service_sample().mark(ANN, 0).mark(BEN, LATE_GROUP).write(tmp_path)
    )
    with stopped_at("unit_headcount"):
        regenerate_unit_headcounts(spark, source, output)
    with stopped_at("group_headcount"):
        backport_unit_history(spark, source, output)
    marks_df = open_warehouse(spark, source, output).tables().attendance
    assert to_sorted_rows(marks_df, "person_id", "group_id") == [
        (ANN, 0),
        (BEN, LATE_GROUP),
    ]


def test_undo_requires_both_backups(spark, tmp_path, output):
    source = make_two_service_sample().write(tmp_path)
    regenerate_unit_attendance(spark, source, output)
    with pytest.raises(JobPreconditionError, match="no safety copy of unit_headcount"):
        undo_rollup(spark, source, output)


def test_first_complete_backup_is_retained(spark, tmp_path, output):
    sources = [
        Sample().unit_count(EARLY, n).write(tmp_path / str(n)) for n in (1, 2, 3)
    ]
    with stopped_at("unit_headcount_as_exported"):
        keep_safety_copies(spark, sources[0], output)
    for source in sources[1:]:
        summary_df = keep_safety_copies(spark, source, output)
        assert to_sorted_rows(summary_df) == [("unit_headcount", 1, SUNDAY, 1, 2)]


def test_backport_merges_marks_with_or_and_preserves_existing_checkins(
    spark, tmp_path, output
):
    merge_cases = [(0, 1, 1), (1, 0, 1), (0, 0, 0), (None, 1, None), (1, None, None)]
    sample = make_two_service_sample().mark(ANN, 0, 1, week(9), checkin=7)
    for week_index, (existing, backported, _) in enumerate(merge_cases):
        sample.mark(ANN, EARLY_GROUP, existing, week(week_index))
        sample.mark(ANN, 0, backported, week(week_index), checkin=7)
    source = sample.write(tmp_path)
    expected = [(week(n), merged, None) for n, (*_, merged) in enumerate(merge_cases)]
    for _ in range(2):
        marks_df = backport_unit_history(spark, source, output).where("group_id <> 0")
        assert to_sorted_rows(marks_df, "meet_date", "present", "checkin_id") == [
            *expected,
            (week(9), 1, 7),
        ]


def test_backport_is_rejected_until_rollup_is_undone(spark, tmp_path, output):
    source = make_two_service_sample().mark(ANN, LATE_GROUP).write(tmp_path)
    regenerate_unit_headcounts(spark, source, output)
    for backport in (backport_unit_history, backport_headcounts):
        with pytest.raises(JobPreconditionError, match="the roll-up has run"):
            backport(spark, source, output)
    undo_rollup(spark, source, output)
    assert to_sorted_rows(backport_unit_history(spark, source, output), "group_id") == [
        (LATE_GROUP,)
    ]
