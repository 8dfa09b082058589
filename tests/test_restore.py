"""Tests that a restore reuses the backup files and compares marks in packed form."""

from musterline.plans.install import BEFORE_INSTALL, install_all_steps, restore_backup
from musterline.sources.schemas import SCHEMAS
from musterline.sources.warehouse import GROUP_MARKS, open_warehouse
from tests.support import (
    ANN,
    BEN,
    EARLY_GROUP,
    Sample,
    to_multiset,
    to_sorted_rows,
    make_two_service_sample,
    week,
)


def test_restore_reuses_backup_files_and_counts_differences(spark, tmp_path, output):
    original = make_two_service_sample()
    edited = Sample()
    for sample in (original, edited):
        sample.mark(ANN, EARLY_GROUP, 1, week(1)).mark(BEN, EARLY_GROUP, None)
    original.mark(BEN, EARLY_GROUP, None).mark(ANN, EARLY_GROUP, checkin=7).mark(ANN, 0)
    edited.mark(ANN, EARLY_GROUP)
    for person_id, (old, new) in enumerate(
        [(0, 1), (None, 0), (2, 0), (3, 1), (-1, -1)], 103
    ):
        original.mark(person_id, EARLY_GROUP, old)
        edited.mark(person_id, EARLY_GROUP, new)
    warehouse = open_warehouse(spark, original.write(tmp_path / "source"), output)
    install_all_steps(spark, warehouse, step="backup")
    marks_df = spark.createDataFrame(edited.rows["attendance"], SCHEMAS["attendance"])
    warehouse.write_table("attendance", marks_df)

    report_df = restore_backup(spark, warehouse).where("table_name = 'attendance'")
    assert to_sorted_rows(report_df) == [(1, "attendance", 5, 6, 10)]
    assert "bit_or" in report_df._jdf.queryExecution().optimizedPlan().toString()
    assert warehouse.folders(GROUP_MARKS) == warehouse.folders(
        f"{GROUP_MARKS}_{BEFORE_INSTALL}"
    )
    assert to_multiset(warehouse.tables().attendance) == to_multiset(
        warehouse.source.attendance
    )
