"""Approximate statistics across all tenants, computed from compact, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.calendar import month_start
from musterline.operators.registers import merge_registers, pack, unpack_registers
from musterline.reports.headcounts import group_extras
from musterline.sources.tables import Source, open_tables

# 2^14 HyperLogLog buckets: a standard error of 0.8%, and nearly exact counts for small sets.
LOG_BUCKETS = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_distinct_attenders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct attenders per tenant and month; null means all tenants or all months."""
    present_marks = open_tables(spark, source).attendance.where(F.col("present") == 1)
    month_key = ["tenant_id", "month_start"]
    monthly_registers = merge_registers(
        pack(present_marks, month_start("meet_date").alias("month_start")), *month_key
    )
    person_hash = F.xxhash64("tenant_id", "person_id")
    return (
        unpack_registers(monthly_registers, "present")
        .groupBy(month_key)
        .agg(F.hll_sketch_agg(person_hash, LOG_BUCKETS).alias("sketch"))
        .cube(month_key)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("attenders"))
    )


def approx_extras_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of meeting extras per date, as a baseline for detecting miscounts."""
    estimates = F.percentile_approx(
        "extras", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        group_extras(spark, source)
        .where(F.col("headcount").isNotNull())
        .groupBy("meet_date")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
