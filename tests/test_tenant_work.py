"""Tests that tenant-scoped jobs do not shuffle or rewrite other tenants' attendance marks."""

import pytest
from pyspark.sql import functions as F

from musterline import Export
from musterline.keys import GROUP_KEY
from musterline.operators import joins
from musterline.operators.rollup import build_rollup_registers
from musterline.plans.backport import backport_unit_history
from musterline.plans.teardown import purge_group_attendance
from musterline.sources.warehouse import GROUP_MARKS, open_warehouse
from tests.support import (
    ANN,
    EARLY_GROUP,
    Sample,
    to_multiset,
    to_sorted_rows,
    settings,
    make_two_service_sample,
    week,
)

TINY_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def test_group_join_avoids_shuffle_above_broadcast_threshold(spark, odd_export):
    expected = build_rollup_registers(Export(spark, odd_export))
    with settings(spark, TINY_BROADCAST_THRESHOLD_CONF):
        registers = build_rollup_registers(Export(spark, odd_export))
        assert (
            "Exchange hash"
            not in registers._jdf.queryExecution().executedPlan().toString()
        )
        assert to_multiset(registers, *expected.columns) == to_multiset(expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_packed_lookup_join_matches_regular_join(spark, monkeypatch, how):
    group_ids = [None, -(2**63), -1, 0, 63, 64, 65, 2**63 - 1]
    keys = [
        (tenant_id, group_id) for tenant_id in (None, 1, 2) for group_id in group_ids
    ]
    df = spark.createDataFrame(keys, "tenant_id long, group_id long")
    lookup = df.where("NOT tenant_id <=> 2 AND NOT group_id <=> 65")
    lookup = lookup.withColumn("flag", F.col("group_id").eqNullSafe(63))
    expected = df.join(lookup, GROUP_KEY, how)
    with settings(spark, TINY_BROADCAST_THRESHOLD_CONF):
        joined = joins.try_broadcast_join(df, lookup, GROUP_KEY, how)
        assert to_multiset(joined, *expected.columns) == to_multiset(expected)
        monkeypatch.setattr(joins, "PACKED_LOOKUP_ROWS", 1)
        assert joins.try_broadcast_join(df, lookup, GROUP_KEY, how) is None


def test_second_job_for_tenant_preserves_other_tenants_files(spark, tmp_path, output):
    sample = make_two_service_sample().mark(ANN, EARLY_GROUP)
    sample.tenant = 2
    sample.unit(3, "Noon").group(13, "Noon Attendance").person(201, 3).mark(201, 0)
    warehouse = open_warehouse(spark, sample.write(tmp_path / "source"), output)
    backport_unit_history(spark, warehouse)
    Sample().mark(ANN, EARLY_GROUP, 1, week(1)).write(tmp_path / "source", "later")
    purge_group_attendance(spark, warehouse, tenants=[2])
    other_tenant_marks = [(ANN, week(0)), (ANN, week(1))]
    assert (
        to_sorted_rows(warehouse.read(GROUP_MARKS), "person_id", "meet_date")
        == other_tenant_marks
    )

    dirs_before = set(warehouse.folders(GROUP_MARKS))
    backport_unit_history(spark, warehouse, tenants=[2])
    assert dirs_before < set(warehouse.folders(GROUP_MARKS))
    marks = to_sorted_rows(warehouse.read(GROUP_MARKS), "person_id", "meet_date")
    assert marks == [*other_tenant_marks, (201, week(0))]
