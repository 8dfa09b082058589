"""Tests for the incremental jobs, which recompute only changed data."""

from musterline.operators import scopes
from musterline.plans.incremental import (
    DAILY_ROLLUP,
    find_changed_days,
    roll_up_new_marks,
    update_unit_headcounts,
)
from musterline.plans.refresh import REFRESH_LOG, refresh
from musterline.plans.rollup import regenerate_unit_headcounts
from musterline.sources.warehouse import UNIT_MARKS, open_warehouse
from tests.support import (
    ANN,
    BEN,
    EARLY,
    EARLY_GROUP,
    LATE,
    LATE_GROUP,
    Sample,
    to_sorted_rows,
    stopped_at,
    make_two_service_sample,
    week,
)


def make_two_tenant_sample() -> Sample:
    sample = (
        make_two_service_sample().field(5).option(6, 5, "Late").mark(ANN, EARLY_GROUP)
    )
    sample.tenant = 2
    sample.unit(3, "Hall").group(13, "Hall Attendance").status(23, "person", "Regular")
    return sample.person(201, 3, 23).mark(201, 13)


def refresh_and_list_jobs(spark, source, output, **options):
    return to_sorted_rows(
        refresh(spark, source, output, **options).where("ran"), "tenant_id", "job"
    )


def test_refresh_recomputes_only_changed_tenants_and_retries_interrupted_job(
    spark, tmp_path, output
):
    source_dir = tmp_path / "source"
    source = make_two_tenant_sample().write(source_dir)
    assert len(refresh_and_list_jobs(spark, source, output)) == 4

    changes = Sample().value(ANN, 5, 6).mark(BEN, LATE_GROUP)
    changes.tenant = 2
    changes.person(202, 3, 23).mark(202, 13).write(source_dir, "later")
    with stopped_at("unit_headcount"):
        refresh(spark, source, output)
    assert refresh_and_list_jobs(spark, source, output) == [(1, "rollup")]
    assert refresh_and_list_jobs(spark, source, output) == []

    warehouse = open_warehouse(spark, source, output)
    tables = warehouse.tables()
    assert to_sorted_rows(tables.membership.where("tenant_id = 2"), "person_id") == [
        (201,)
    ]
    assert (
        tables.membership.where(f"person_id = {ANN}")
        .select("status_id")
        .distinct()
        .count()
        == 1
    )
    assert to_sorted_rows(tables.attendance.where("group_id = 0"), "person_id") == [
        (ANN,),
        (BEN,),
        (201,),
    ]
    assert to_sorted_rows(
        warehouse.read(REFRESH_LOG).where("tenant_id = 1"), "job", "reason"
    ) == [
        ("members", "changed"),
        ("members", "no_state"),
        ("rollup", "changed"),
        ("rollup", "no_state"),
    ]


def test_thorough_refresh_detects_new_mark(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(scopes, "TENANTS_IN_FILTER", 1)
    source_dir = tmp_path / "source"
    source = make_two_tenant_sample().write(source_dir)
    refresh(spark, source, output, thorough=True)
    Sample().mark(BEN, LATE_GROUP).write(source_dir, "later")
    assert refresh_and_list_jobs(spark, source, output, thorough=True) == [
        (1, "rollup")
    ]


def test_late_arriving_mark_recomputes_only_affected_day(spark, tmp_path, output):
    source_dir = tmp_path / "source"
    sample = (
        make_two_service_sample()
        .mark(ANN, EARLY_GROUP, 0, week(0))
        .mark(BEN, LATE_GROUP, 0, week(0))
    )
    source = sample.mark(ANN, EARLY_GROUP, 1, week(1)).write(source_dir)
    roll_up_new_marks(spark, source, output)

    # This mark arrives in the export out of order, after one that was saved a week later.
    Sample().mark(ANN, LATE_GROUP, 1, week(0)).mark(ANN, 0, 1, week(1)).write(
        source_dir, "late"
    )
    with stopped_at(DAILY_ROLLUP):
        roll_up_new_marks(spark, source, output)
    expected = [
        (1, week(0), ANN, 1, 2),
        (1, week(0), BEN, 0, 2),
        (1, week(1), ANN, 1, 1),
    ]
    for _ in range(2):
        assert to_sorted_rows(roll_up_new_marks(spark, source, output)) == expected


def make_five_week_sample(edited: bool) -> Sample:
    """Build a five-week sample, optionally with a late mark, corrected count, unit change and deleted day."""
    sample = make_two_service_sample().person(103, LATE if edited else EARLY)
    for week_index in range(4 if edited else 5):
        headcount = 9 if edited and week_index == 2 else 5
        sample.mark(ANN, EARLY_GROUP, 1, week(week_index)).group_count(
            EARLY_GROUP, headcount, week(week_index)
        )
    if edited:
        sample.mark(BEN, EARLY_GROUP, 1, week(1)).mark(BEN, 0, 1, week(0))
    return sample.mark(103, EARLY_GROUP, 1, week(3))


def test_unit_marks_and_headcounts_update_incrementally_by_day(spark, tmp_path, output):
    before, after = (
        make_five_week_sample(edited).write(tmp_path / str(edited))
        for edited in (False, True)
    )
    initial_rows = to_sorted_rows(
        update_unit_headcounts(spark, before, output).drop("run_no")
    )
    warehouse = open_warehouse(spark, after, output)
    assert [
        row[1:] for row in to_sorted_rows(update_unit_headcounts(spark, warehouse))
    ] == [
        (week(0), EARLY, 5, 1),
        (week(1), EARLY, 4, 2),
        (week(1), LATE, 4, 2),
        (week(2), EARLY, 9, 2),
        (week(3), EARLY, 4, 2),
        (week(3), LATE, 4, 2),
    ]
    assert not any(str(week(0)) in folder for folder in warehouse.folders(UNIT_MARKS))
    marks = to_sorted_rows(warehouse.read(UNIT_MARKS))
    regenerate_unit_headcounts(spark, warehouse)
    assert to_sorted_rows(warehouse.read(UNIT_MARKS)) == marks
    assert (
        to_sorted_rows(update_unit_headcounts(spark, before, output).drop("run_no"))
        == initial_rows
    )


def test_find_changed_days_detects_updated_moved_and_deleted_marks(
    spark, tmp_path, output
):
    before = Sample()
    for week_index in range(5):
        before.mark(ANN, EARLY_GROUP, None, week(week_index)).mark(
            BEN, LATE_GROUP, 1, week(week_index)
        )
    find_changed_days(spark, before.write(tmp_path / "before"), output)

    after = (
        Sample()
        .mark(BEN, LATE_GROUP)
        .mark(BEN, LATE_GROUP)
        .mark(ANN, EARLY_GROUP, None)
    )
    after.mark(ANN, EARLY_GROUP, 0, week(1)).mark(BEN, LATE_GROUP, 1, week(1))
    after.mark(ANN, LATE_GROUP, None, week(2)).mark(BEN, EARLY_GROUP, 1, week(2))
    after.mark(BEN, LATE_GROUP, 1, week(3)).mark(BEN, LATE_GROUP, 1, week(5)).mark(
        ANN, 0
    )
    days_df = find_changed_days(spark, after.write(tmp_path / "after"), output)
    assert [row[2:] for row in to_sorted_rows(days_df)] == [
        (2, 2, "same"),
        (2, 2, "changed"),
        (2, 2, "changed"),
        (2, 1, "changed"),
        (2, 0, "changed"),
        (0, 1, "new"),
    ]
