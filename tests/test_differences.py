"""Exports load incrementally: cost scales with the changed rows rather than the stored data."""

from musterline.operators import differences
from musterline.plans.backport import backport_unit_history
from musterline.sources.warehouse import GROUP_MARKS, open_warehouse
from tests.support import (
    ANN,
    BEN,
    EARLY_GROUP,
    Sample,
    to_multiset,
    to_sorted_rows,
    make_two_service_sample,
)


def test_late_arriving_marks_are_appended_unless_they_replace_existing_marks(
    spark, tmp_path, output, at_scale
):
    source_dir = tmp_path / "source"
    warehouse = open_warehouse(
        spark, make_two_service_sample().mark(ANN, 0).write(source_dir), output
    )
    backport_unit_history(spark, warehouse)
    initial_dirs = set(warehouse.folders(GROUP_MARKS))

    Sample().mark(BEN, EARLY_GROUP).mark(BEN, EARLY_GROUP).write(source_dir, "late")
    warehouse.take_up_export(["attendance"])
    assert initial_dirs < set(warehouse.folders(GROUP_MARKS))
    assert to_multiset(warehouse.read(GROUP_MARKS), "person_id", "present") == {
        (ANN, 1): 1,
        (BEN, 1): 2,
    }

    Sample().mark(ANN, EARLY_GROUP, 0).write(source_dir, "correction")
    warehouse.take_up_export(["attendance"])
    assert to_multiset(warehouse.read(GROUP_MARKS), "person_id", "present") == {
        (ANN, 0): 1,
        (BEN, 1): 2,
    }


def test_filtering_to_changed_tenants_preserves_all_changes(spark, at_scale):
    old_df, new_df = (
        spark.createDataFrame(rows, "tenant_id long, value long")
        for rows in (
            [(1, 1), (2, 1), (2, None), (None, 1), (3, 1), (3, 1)],
            [(1, 1), (2, 1), (None, 2), (3, 2), (3, 2), (4, 1)],
        )
    )
    changes_df = differences.changed_rows(old_df, new_df)
    unchanged_df, outdated_df = differences.split_by_changes(
        old_df, changes_df, old_df.columns
    )
    assert to_sorted_rows(outdated_df) == [(None, 1), (2, None), (3, 1), (3, 1)]
    assert to_multiset(
        unchanged_df.unionByName(differences.added_rows(changes_df))
    ) == to_multiset(new_df)
