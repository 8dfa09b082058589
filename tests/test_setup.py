"""Tests for the setup jobs, whose generated IDs cannot be checked against reference SQL."""

from collections import defaultdict

import pytest

from musterline import Export, Rules
from musterline.plans import legacy_groups, setup
from musterline.sources.warehouse import open_warehouse
from tests.support import (
    ANN,
    LATE,
    LATE_GROUP,
    Sample,
    run_statement,
    to_multiset,
    to_sorted_rows,
    run_partial_statement,
    make_two_service_sample,
)


def assert_ids_unused(new_ids, export_dir, *id_columns):
    used_ids_sql = " UNION ".join(
        f"SELECT {column.split('.')[1]} FROM {column.split('.')[0]}"
        for column in id_columns
    )
    assert new_ids and set(new_ids.values()) == {1}
    assert not new_ids.keys() & {
        (0,),
        (None,),
        *to_multiset(run_statement(export_dir, used_ids_sql)),
    }


def test_creates_missing_groups_for_recording_units(spark, odd_export, output):
    warehouse = open_warehouse(spark, odd_export, output)
    created = setup.create_attendance_groups(spark, warehouse).toArrow()
    after = warehouse.tables()

    expected = run_partial_statement(odd_export, "plans", "units_without_group")
    assert to_multiset(created, *expected.column_names) == to_multiset(expected)
    flags = to_multiset(
        created, "is_archived", "owner_id", "show_add_family", "share_member_details"
    )
    assert set(flags) == {(0, None, "no", 0)}
    assert to_multiset(after.grp) == to_multiset(
        run_statement(odd_export, "FROM grp")
    ) + to_multiset(created, *after.grp.columns)
    id_columns = (
        f"{table}.group_id"
        for table in ("grp", "attendance", "membership", "group_headcount")
    )
    assert_ids_unused(to_multiset(created, "group_id"), odd_export, *id_columns)

    categories = after.grp_category.where("category_name = 'Unit Attendance Groups'")
    min_category_ids = to_multiset(categories.groupBy("tenant_id").min("category_id"))
    assert (
        to_multiset(created, "tenant_id", "category_id").keys()
        <= min_category_ids.keys()
    )
    new_categories = after.grp_category.exceptAll(warehouse.source.grp_category)
    id_columns = (
        "grp_category.category_id",
        "grp_category.parent_id",
        "grp.category_id",
    )
    assert_ids_unused(
        to_multiset(new_categories, "category_id"), odd_export, *id_columns
    )


def test_rerun_creates_groups_only_for_unnamed_units(spark, tmp_path, output):
    sample = (
        Sample()
        .unit(1, "Early")
        .unit(2, None)
        .unit(3, "Idle", days=0)
        .group(-1, "Choir")
    )
    source = sample.write(tmp_path)
    first_run = setup.create_attendance_groups(spark, source, output)
    assert to_sorted_rows(first_run, "unit_id", "group_id", "category_id") == [
        (1, 1, 1),
        (2, 2, 1),
    ]
    second_run = setup.create_attendance_groups(spark, source, output)
    assert to_sorted_rows(second_run, "unit_id", "group_id", "category_id") == [
        (2, 3, 1)
    ]
    unit_group_map = open_warehouse(spark, source, output).read(setup.UNIT_GROUP_MAP)
    assert to_sorted_rows(unit_group_map) == [(1, 1, 1, "Early Attendance")]


def test_uses_configured_group_suffix_and_category_name(spark, tmp_path):
    rules = Rules(group_suffix=" Roll", category_name="Rolls")
    export = Export(
        spark, make_two_service_sample().group(13, "Late Roll").write(tmp_path), rules
    )
    created = setup.create_attendance_groups(spark, export)
    assert to_sorted_rows(created, "group_name", "category_name") == [
        ("Early Roll", "Rolls")
    ]


def test_secondary_field_has_option_for_every_recording_unit(spark, odd_export, output):
    warehouse = open_warehouse(spark, odd_export, output)
    result = setup.create_secondary_field(spark, warehouse)
    expected = run_partial_statement(odd_export, "plans", "options_after_setup")
    assert to_multiset(result, *expected.column_names) == to_multiset(expected)

    new_options = result.where("option_is_new").toArrow()
    ranks_by_tenant = defaultdict(list)
    for tenant_id, rank in to_sorted_rows(new_options, "tenant_id", "option_rank"):
        ranks_by_tenant[tenant_id].append(rank)
    assert all(ranks == list(range(len(ranks))) for ranks in ranks_by_tenant.values())
    id_columns = ("custom_field_option.option_id", "custom_field_value.option_id")
    assert_ids_unused(to_multiset(new_options, "option_id"), odd_export, *id_columns)

    before = warehouse.source
    after = warehouse.tables()
    added_rows = to_multiset(
        new_options, "option_id", "tenant_id", "field_id", "option_value", "option_rank"
    )
    assert (
        to_multiset(after.custom_field_option)
        == to_multiset(before.custom_field_option) + added_rows
    )
    new_fields = after.custom_field.exceptAll(before.custom_field).toArrow()
    assert set(to_multiset(new_fields, "field_type", "allow_multiple")) == {
        ("select", 1)
    }
    id_columns = (
        f"custom_field{suffix}.field_id" for suffix in ("", "_option", "_value")
    )
    assert_ids_unused(to_multiset(new_fields, "field_id"), odd_export, *id_columns)


def test_field_and_report_creation_is_idempotent(spark, tmp_path, output):
    source = make_two_service_sample().write(tmp_path)
    for is_new in (True, False):
        options = setup.create_secondary_field(spark, source, output)
        assert to_sorted_rows(
            options, "option_value", "field_is_new", "option_is_new"
        ) == [
            ("Early", is_new, is_new),
            ("Late", is_new, is_new),
        ]
        reports = setup.register_secondary_report(spark, source, output)
        assert to_sorted_rows(reports, "tenant_id", "field_id") == [(1, 1)]


@pytest.mark.parametrize(("last", "rank"), [(False, 0), (True, 8)])
def test_new_option_rank_follows_configured_rule(spark, tmp_path, last, rank):
    export_dir = (
        make_two_service_sample().field(5).option(6, 5, "Early", rank=7).write(tmp_path)
    )
    export = Export(spark, export_dir, Rules(rank_new_options_last=last))
    options = setup.create_secondary_field(spark, export)
    assert to_sorted_rows(options, "option_value", "option_rank") == [
        ("Early", 7),
        ("Late", rank),
    ]


def test_only_unambiguous_near_misses_are_renamed(spark, tmp_path, output):
    sample = Sample().unit(1, "Early").unit(2, "Late").unit(3, "Noon")
    names = [
        "early  attendance",
        "late attendance",
        "LATE Attendance",
        "noon attendance",
    ]
    for group_id, name in enumerate([*names, "Noon Attendance"], start=1):
        sample.group(group_id, name)
    warehouse = open_warehouse(spark, sample.write(tmp_path), output)
    legacy_groups.rename_near_miss_groups(spark, warehouse)
    stored_names = [
        name
        for _, name in to_sorted_rows(warehouse.tables().grp, "group_id", "group_name")
    ]
    assert stored_names == ["Early Attendance", *names[1:], "Noon Attendance"]


def test_fill_secondary_field_is_idempotent(spark, tmp_path, output):
    sample = (
        make_two_service_sample()
        .field(5)
        .option(LATE, 5, "Late")
        .member(ANN, LATE_GROUP)
    )
    warehouse = open_warehouse(spark, sample.write(tmp_path), output)
    inserted_counts = [
        legacy_groups.fill_secondary_field(spark, warehouse).count() for _ in range(2)
    ]
    assert inserted_counts == [1, 0]
    assert to_sorted_rows(warehouse.tables().custom_field_value) == [(ANN, 1, 5, LATE)]
