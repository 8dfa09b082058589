"""Tests for the backport's shuffle behavior and how it stores attendance marks."""

from pathlib import Path

import pyarrow.parquet as pq

from musterline.plans.backport import backport_unit_history
from musterline.sources.warehouse import GROUP_MARKS, open_warehouse
from tests.support import (
    ANN,
    BEN,
    EARLY_GROUP,
    LATE_GROUP,
    to_sorted_rows,
    plans_of_writes,
    make_two_service_sample,
)


def test_meetings_without_backported_marks_skip_merge(
    spark, tmp_path, output, at_scale
):
    sample = make_two_service_sample().mark(ANN, 0).mark(ANN, EARLY_GROUP, 0)
    source = (
        sample.mark(BEN, LATE_GROUP, 0)
        .mark(BEN, LATE_GROUP, 0)
        .write(tmp_path / "source")
    )
    warehouse = open_warehouse(spark, source, output)
    with plans_of_writes(GROUP_MARKS) as plans:
        backport_unit_history(spark, warehouse)
    assert "Union" in plans[0].split("Window")[0]
    assert to_sorted_rows(warehouse.read(GROUP_MARKS), "person_id", "present") == [
        (ANN, 1),
        (BEN, 0),
    ]
    [folder] = warehouse.folders(GROUP_MARKS)
    footers = map(pq.read_metadata, Path(folder).glob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
