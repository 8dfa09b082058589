"""Tests for step-by-step installation, rollback and teardown."""

from pathlib import Path

import pytest

from musterline import Export, Tables
from musterline.errors import ExportValidationError, JobPreconditionError
from musterline.operators.scopes import Tenants
from musterline.plans.exchange import adopt_export, write_export
from musterline.plans.install import STEPS, install_all_steps, restore_backup
from musterline.plans.rollup import regenerate_unit_headcounts, undo_rollup
from musterline.plans.setup import UNIT_GROUP_MAP, create_attendance_groups
from musterline.plans.teardown import SENTENCES, teardown_attendance_groups
from musterline.sources import progress
from musterline.sources.schemas import SCHEMAS
from musterline.sources.warehouse import open_warehouse
from tests.support import (
    ANN,
    BEN,
    EARLY,
    EARLY_GROUP,
    LATE,
    REGULAR,
    Sample,
    to_multiset,
    to_sorted_rows,
    stopped_at,
    make_two_service_sample,
)


@pytest.fixture
def units_only(tmp_path):
    """Write an export for a tenant with only unit-level attendance and headcounts."""
    sample = (
        Sample()
        .unit(EARLY, "Early")
        .unit(LATE, "Late")
        .status(REGULAR, "person", "Regular")
    )
    sample.person(ANN, EARLY, REGULAR).person(BEN, LATE, REGULAR)
    return (
        sample.mark(ANN, 0, 1)
        .mark(BEN, 0, 0)
        .unit_count(EARLY, 4)
        .write(tmp_path / "source")
    )


def get_completed_steps(warehouse):
    return [
        step
        for step in progress.read_progress(warehouse).first().steps
        if step in STEPS
    ]


def test_interrupted_install_resumes_and_can_be_rolled_back(spark, units_only, output):
    for table, last_completed_step in [
        ("membership", "create_field"),
        ("unit_headcount", "backport"),
    ]:
        with stopped_at(table):
            install_all_steps(spark, units_only, output)
        assert (
            get_completed_steps(open_warehouse(spark, units_only, output, reads=()))[-1]
            == last_completed_step
        )

    warehouse = open_warehouse(spark, units_only, output)
    for step in (None, "backport"):
        assert to_sorted_rows(install_all_steps(spark, warehouse, step=step)) == [
            (1, 2, 4, 2, 2, 1, 1, 4)
        ]
        assert warehouse.tables().group_headcount.count() == 1
    assert get_completed_steps(warehouse) == list(STEPS)

    changes_df = restore_backup(spark, Tables({}.get), output)
    assert (1, "attendance", 2, 0, 2) in to_sorted_rows(changes_df)
    warehouse = open_warehouse(spark, units_only, output)
    assert all(
        to_multiset(warehouse.tables()[name]) == to_multiset(warehouse.source[name])
        for name in SCHEMAS
    )
    assert get_completed_steps(warehouse) == []


def test_late_onboarding_and_teardown_preserve_tenant_history(
    spark, units_only, output
):
    def read_history():
        tables = open_warehouse(spark, units_only, output, reads=()).tables(
            Tenants([2])
        )
        marks = to_sorted_rows(tables.attendance.where("group_id = 0"), "person_id")
        return marks, to_sorted_rows(tables.unit_headcount, "headcount")

    install_all_steps(spark, units_only, output)
    late_sample = Sample()
    late_sample.tenant = 2
    late_sample.unit(3, "Hall").status(23, "person", "Regular").person(
        201, 3, 23
    ).person(202)
    late_sample.mark(201, 0).mark(202, 0).unit_count(3, 6).write(
        Path(units_only), "late"
    )
    original_history = ([(201,), (202,)], [(6,)])
    derived_history = ([(201,)], [(6,)])
    regenerate_unit_headcounts(spark, units_only, output)
    assert read_history() == original_history

    summary_df = install_all_steps(spark, units_only, output)
    assert to_sorted_rows(summary_df) == [
        (1, 2, 4, 2, 2, 1, 1, 4),
        (2, 1, 1, 1, 1, 1, 1, 6),
    ]
    teardown_attendance_groups(spark, units_only, output, tenants=[2])
    with pytest.raises(JobPreconditionError, match="the roll-up has run for tenant 2"):
        install_all_steps(spark, units_only, output)
    estimates_df = regenerate_unit_headcounts(spark, units_only, output)
    assert to_sorted_rows(estimates_df, "tenant_id", "headcount") == [(1, 4), (2, 6)]
    assert read_history() == derived_history
    assert to_sorted_rows(
        undo_rollup(spark, units_only, output, tenants=[2]), "tenant_id"
    ) == [(2,)]
    assert read_history() == original_history


def test_named_steps_must_run_in_order(spark, units_only, output):
    with pytest.raises(
        JobPreconditionError, match="backup has to come before create_groups"
    ):
        install_all_steps(spark, units_only, output, step="create_groups")
    install_all_steps(spark, units_only, output, step="backup")
    summary_df = install_all_steps(spark, units_only, output, step="create_groups")
    assert to_sorted_rows(summary_df, "attendance_groups", "memberships") == [(2, 0)]
    with pytest.raises(JobPreconditionError):
        install_all_steps(spark, units_only, output, step="rollup")


def test_nothing_is_written_when_export_fails_validation(spark, tmp_path, output):
    with pytest.raises(ExportValidationError):
        install_all_steps(
            spark,
            make_two_service_sample().member(None, EARLY_GROUP).write(tmp_path),
            output,
        )
    assert not Path(output).exists()


def test_teardown_is_atomic_idempotent_and_keeps_audit_log(spark, tmp_path, output):
    sample = (
        make_two_service_sample().unit(3, "Noon").mark(ANN, EARLY_GROUP).mark(ANN, 0)
    )
    source = sample.field(5).option(6, 5, "Late").value(ANN, 5, 6).write(tmp_path)
    warehouse = open_warehouse(spark, source, output)
    create_attendance_groups(spark, warehouse)
    with stopped_at("custom_field"):
        teardown_attendance_groups(spark, warehouse)
    assert warehouse.tables().grp.count() == 3

    first_run_df = teardown_attendance_groups(spark, warehouse)
    assert to_sorted_rows(first_run_df.where("rows_kept > 0")) == [
        (1, "attendance", 2, 1, 1)
    ]
    assert to_sorted_rows(teardown_attendance_groups(spark, warehouse)) == [
        (1, "attendance", 1, 0, 1)
    ]
    audit_rows = to_sorted_rows(warehouse.read(SENTENCES), "sentence")
    assert audit_rows == [("Ann Lee was in Secondary Units: Late",)]
    assert UNIT_GROUP_MAP not in warehouse


def test_exports_tables_and_adopts_newer_export(spark, tmp_path, output):
    source = (
        make_two_service_sample()
        .mark(ANN, EARLY_GROUP)
        .group_count(EARLY_GROUP, 3)
        .write(tmp_path / "a")
    )
    warehouse = open_warehouse(spark, source, output)
    regenerate_unit_headcounts(spark, warehouse)
    new_export_dir = tmp_path / "b"
    write_export(spark, warehouse.tables(), str(new_export_dir))
    assert to_sorted_rows(
        Export(spark, str(new_export_dir)).unit_headcount, "unit_id", "headcount"
    ) == [(EARLY, 3)]

    Sample().mark(BEN, EARLY_GROUP).write(new_export_dir, "later")
    adopt_export(spark, str(new_export_dir), output)
    estimates_df = regenerate_unit_headcounts(spark, str(new_export_dir), output)
    assert to_sorted_rows(estimates_df, "unit_id", "headcount") == [
        (EARLY, 2),
        (LATE, 2),
    ]
