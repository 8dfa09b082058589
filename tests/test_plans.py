"""Tests for the physical plan properties needed to scale to very large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline import Export, catalog
from musterline.functions import bitsets
from musterline.keys import GROUP_KEY
from musterline.operators.groups import exclude_attendance_groups
from musterline.operators.joins import filter_bloom_matches, lookup_join
from musterline.operators.memberships import build_attendance_memberships
from musterline.operators.rollup import build_rollup_registers
from musterline.operators.scopes import Tenants
from musterline.plans.ingest import LANDED_MARKS, ingest_attendance
from musterline.plans.rollup import get_rollup_tables
from musterline.sources.warehouse import open_warehouse
from tests.support import (
    ANN,
    EARLY,
    EARLY_GROUP,
    REGULAR,
    Sample,
    settings,
    make_two_service_sample,
    week,
)

READ_ONLY_REPORTS = sorted(catalog.REPORTS.keys() - {"write_export"})
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
    "Broadcast",
)


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_file_scans(df: DataFrame, table: str) -> list[str]:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return re.findall(rf"FileScan.*{table}.*", get_executed_plan(df))


@pytest.mark.parametrize("name", READ_ONLY_REPORTS)
def test_report_avoids_forbidden_plan_nodes_and_handles_empty_input(
    spark, tmp_path, at_scale, name
):
    result_df = catalog.REPORTS[name](spark, Sample().write(tmp_path))
    plan = get_executed_plan(result_df)
    assert [operator for operator in FORBIDDEN_PLAN_NODES if operator in plan] == []
    assert result_df.isEmpty()


def test_headcount_estimate_scans_once_with_pushdown_and_column_pruning(
    spark, small_export, at_scale
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result_df = catalog.REPORTS["unit_headcount_explained"](spark, small_export)
        result_df.collect()
        [scan] = re.findall(
            r"FileScan.*attendance\.parquet.*", get_executed_plan(result_df)
        )
    assert "EqualTo(present,1)" in scan and "Not(EqualTo(group_id,0))" in scan
    assert "marked_at" not in scan and "checkin_id" not in scan


def test_marks_are_unpacked_only_after_last_shuffle(spark, small_export):
    plan = get_executed_plan(catalog.REPORTS["rollup_by_weekday"](spark, small_export))
    assert "Exchange" not in plan.split("Generate")[0]


def test_bit_span_of_single_bit_contains_only_its_position(spark):
    words_df = spark.range(64).select("id", bitsets.bit_mask(F.col("id")).alias("word"))
    assert words_df.where(
        bitsets.bit_span("word") != F.array(F.col("id").cast("int"))
    ).isEmpty()


def test_date_filter_prunes_partitions_after_multiple_ingests(
    spark, tmp_path, output, at_scale
):
    for i in range(3):
        sample = (
            make_two_service_sample()
            .mark(ANN, EARLY_GROUP)
            .mark(ANN, EARLY_GROUP, 1, week(i + 1))
        )
        warehouse = open_warehouse(spark, sample.write(tmp_path / str(i)), output)
        ingest_attendance(spark, warehouse)
    filtered_df = (
        warehouse.read(LANDED_MARKS)
        .where(F.col("meet_date") == week(2))
        .select("present")
    )
    [scan] = get_file_scans(filtered_df, LANDED_MARKS)
    assert (
        re.search(rf"PartitionFilters: \[[^]]*= {week(2)}", scan)
        and "marked_at" not in scan
    )
    assert "Exchange" not in get_executed_plan(filtered_df) and filtered_df.count() == 1


def test_salted_join_allows_predicate_pushdown_and_column_pruning(
    spark, small_export, at_scale
):
    export = Export(spark, small_export)
    joined_df = lookup_join(export.attendance, export.grp, GROUP_KEY, "left")
    [scan] = get_file_scans(
        joined_df.where("checkin_id = 7").select("group_name"), "attendance"
    )
    assert "EqualTo(checkin_id,7)" in scan and "marked_at" not in scan


def test_tenant_and_date_filters_are_pushed_down(spark, small_export, at_scale):
    tables = get_rollup_tables(open_warehouse(spark, small_export), Tenants([3]))
    [scan] = get_file_scans(build_rollup_registers(tables), "attendance")
    assert "EqualTo(tenant_id,3)" in scan
    [scan] = get_file_scans(
        catalog.REPORTS["low_attendance_report"](spark, small_export), "attendance"
    )
    assert "GreaterThanOrEqual(meet_date," in scan


def test_purge_applies_bloom_filter_before_shuffle(spark, small_export, at_scale):
    export = Export(spark, small_export)
    retained_df = exclude_attendance_groups(export, export.attendance)
    assert "_bits" in get_executed_plan(retained_df)
    match_count = filter_bloom_matches(
        export.attendance, retained_df.select(GROUP_KEY), GROUP_KEY
    ).count()
    assert retained_df.count() == match_count < export.attendance.count() / 2


def test_membership_fan_out_runs_last_and_splits_large_tenant_across_partitions(
    spark, tmp_path, at_scale
):
    sample = make_two_service_sample()
    for person_id in range(1000, 3000):
        sample.person(person_id, EARLY, REGULAR)
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        memberships_df = build_attendance_memberships(
            Export(spark, sample.write(tmp_path))
        )
        post_join_plan, _ = re.split(
            r"Join \[tenant_id#\d+L, part#", get_executed_plan(memberships_df)
        )
        assert "Exchange" not in post_join_plan and "Sort" not in post_join_plan
        assert memberships_df.select(F.spark_partition_id()).distinct().count() > 16


def test_aqe_splits_partitions_still_skewed_after_salting(spark, at_scale):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("key")
    skewed_df = spark.range(0, 90_000, 1, 16).select(key, "id")
    # In a plain join, aggregating on the join key either before or after would prevent skew splitting.
    lookup_df = spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count()
    result_df = (
        lookup_join(skewed_df, lookup_df, ["key"], salts=2)
        .groupBy("key", "count")
        .sum("id")
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, small_partition_conf):
        assert len(result_df.collect()) == 500
    assert "skew=true" in get_executed_plan(result_df)
