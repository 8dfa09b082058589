"""Tests for recomputing selected days of the rollup, as the live service does for each batch."""

from musterline.operators.scopes import BY_DATE, Scope
from musterline.plans.incremental import recompute_days
from musterline.sources.warehouse import UNIT_MARKS, open_warehouse
from tests.support import (
    ANN,
    BEN,
    EARLY_GROUP,
    to_sorted_rows,
    plans_of_writes,
    make_two_service_sample,
    week,
)


def test_recompute_avoids_shuffling_unpacked_marks_and_preserves_other_rows(
    spark, tmp_path, output, at_scale
):
    sample = (
        make_two_service_sample()
        .mark(ANN, EARLY_GROUP)
        .mark(BEN, 0)
        .mark(BEN, 0, 1, week(1))
    )
    sample.tenant = 2
    source = sample.mark(201, 0).mark(201, 0).write(tmp_path / "source")
    warehouse = open_warehouse(spark, source, output)
    days_df = spark.createDataFrame([(1, week(0))], "tenant_id long, meet_date date")
    with plans_of_writes(UNIT_MARKS) as plans:
        recompute_days(warehouse, Scope(days_df, BY_DATE))
    [plan] = plans
    assert "Exchange" not in plan.split("Generate")[0] and "Join" not in plan
    assert to_sorted_rows(warehouse.read(UNIT_MARKS), "person_id", "meet_date") == [
        (ANN, week(0)),
        (BEN, week(1)),
        (201, week(0)),
        (201, week(0)),
    ]
