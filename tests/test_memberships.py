"""Tests for syncing member statuses and regenerating attendance group memberships."""

from musterline import Export, Rules, StatusMap
from musterline.plans.memberships import regenerate_memberships, sync_member_statuses
from musterline.reports.members import membership_regeneration_diff
from musterline.sources.warehouse import open_warehouse
from tests.support import (
    ANN,
    BEN,
    EARLY,
    EARLY_GROUP,
    LATE_GROUP,
    Sample,
    run_statement,
    to_multiset,
    to_sorted_rows,
    run_partial_statement,
    stopped_at,
    make_two_service_sample,
)


def test_missing_statuses_get_ids_above_max_existing_id(spark, odd_export, output):
    warehouse = open_warehouse(spark, odd_export, output)
    result_df = sync_member_statuses(spark, warehouse)
    expected = run_partial_statement(odd_export, "plans", "member_statuses_after_sync")
    assert to_multiset(result_df, *expected.column_names) == to_multiset(expected)

    stored_df = warehouse.tables().status_option.where("status_kind = 'member'")
    assert to_multiset(stored_df, *result_df.columns[:-1]) == to_multiset(
        result_df.drop("is_new")
    )
    id_queries = (
        f"SELECT status_id FROM {table}"
        for table in ("status_option", "person", "membership")
    )
    [max_id_row] = to_sorted_rows(
        run_statement(
            odd_export, f"SELECT max(status_id) FROM ({' UNION '.join(id_queries)})"
        )
    )
    new_ids = to_sorted_rows(result_df.where("is_new"), "status_id")
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max_id_row


def test_regeneration_assigns_all_members_and_is_idempotent(
    spark, odd_export, output, at_scale
):
    warehouse = open_warehouse(spark, odd_export, output)
    first_run_df = regenerate_memberships(spark, warehouse)
    expected = run_partial_statement(odd_export, "plans", "memberships_after_refill")
    assert to_multiset(first_run_df, *expected.column_names) == to_multiset(expected)
    assert membership_regeneration_diff(spark, warehouse.tables()).isEmpty()
    assert to_multiset(regenerate_memberships(spark, warehouse)) == to_multiset(
        first_run_df
    )


def test_duplicate_labels_resolve_to_lowest_status_id(spark, tmp_path):
    sample = make_two_service_sample().status(22, "person", None).person(103, EARLY, 22)
    for status_id, label in enumerate(
        ["First", "Regular", "Regular", "Other Unit", "Other Unit"]
    ):
        sample.status(status_id + 1, "member", label)
    sample.field(5).option(6, 5, "Early").value(BEN, 5, 6)
    result_df = regenerate_memberships(spark, sample.write(tmp_path))
    assert to_sorted_rows(result_df, "person_id", "group_id", "status_id") == [
        (ANN, EARLY_GROUP, 2),
        (ANN, LATE_GROUP, 4),
        (BEN, EARLY_GROUP, 2),
        (BEN, LATE_GROUP, 2),
        (103, EARLY_GROUP, 1),
        (103, LATE_GROUP, 4),
    ]


def test_status_map_in_rules_determines_stored_statuses(spark, tmp_path, output):
    sample = make_two_service_sample().status(22, "person", "Staff", rank=3)
    sample.status(23, "person", "New", rank=4)
    rules = Rules(
        status_map=StatusMap({3: "Host"}, default="Guest"), other_status="Away"
    )
    export = Export(spark, sample.person(103, EARLY, 22).write(tmp_path), rules)
    warehouse = open_warehouse(spark, export, output)
    early_group_df = regenerate_memberships(spark, warehouse).where(
        f"group_id = {EARLY_GROUP}"
    )
    labels = to_sorted_rows(early_group_df, "person_id", "status_label")
    assert labels == [(ANN, "Guest"), (BEN, "Away"), (103, "Host")]
    added_statuses_df = warehouse.tables().status_option.where("status_kind = 'member'")
    assert to_sorted_rows(added_statuses_df, "status_label") == [
        ("Away",),
        ("Guest",),
        ("Host",),
    ]


def test_applies_per_tenant_status_mappings_in_one_run(spark, tmp_path):
    sample = Sample()
    for sample.tenant in (1, 2, 3):
        sample.unit(EARLY, "Early").group(EARLY_GROUP, "Early Attendance").person(
            ANN, EARLY, 21
        )
        sample.status(21, "person", "Regular").status(31, "member", "A").status(
            32, "member", "B"
        )
    mapping_df = spark.sql("VALUES (1, 21, 31), (2, 21, 32), (3, 21, 99)")
    rules = Rules(
        tenant_statuses=mapping_df.toDF("tenant_id", "status_id", "member_status_id")
    )
    result_df = regenerate_memberships(
        spark, Export(spark, sample.write(tmp_path), rules)
    )
    assert to_sorted_rows(result_df, "tenant_id", "status_label") == [
        (1, "A"),
        (2, "B"),
        (3, "Regular"),
    ]


def test_interrupted_regeneration_leaves_memberships_unchanged(spark, tmp_path, output):
    source = make_two_service_sample().member(ANN, EARLY_GROUP).write(tmp_path)
    with stopped_at("membership"):
        regenerate_memberships(spark, source, output)
    tables = open_warehouse(spark, source, output).tables()
    assert to_sorted_rows(tables.membership, "person_id", "group_id") == [
        (ANN, EARLY_GROUP)
    ]
    assert tables.status_option.count() == 1
