"""Jobs that ingest raw exports into clean tables and quarantine rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions import bitsets
from musterline.functions.calendar import is_after_day
from musterline.keys import DAY_KEY, MEETING_KEY
from musterline.operators.joins import filter_bloom_matches
from musterline.operators.marks import SHEET, from_sheets, in_date_ranges, to_sheets
from musterline.operators.registers import (
    BITSET_COLUMNS,
    person_block,
    with_unknown_references,
)
from musterline.operators.scopes import BY_DATE, Scope
from musterline.sources.people_dump import read_people_dump
from musterline.sources.scratch import materialize
from musterline.sources.store import rebalance_by_partition
from musterline.sources.tables import Tables
from musterline.sources.warehouse import Target, open_warehouse

LANDED_MARKS = "attendance_landed"
QUARANTINED_MARKS = "attendance_quarantine"
QUARANTINED_PEOPLE = "person_quarantine"
UNKNOWN_REFERENCE_OUTCOMES = ["unknown_person", "unknown_group"]


def _classify_sheets(tables: Tables) -> DataFrame:
    """Return the export's sheets with a bitset of people for each validation outcome."""
    known_people = bitsets.difference("marked", "strangers")
    return with_unknown_references(to_sheets(tables.attendance), tables).select(
        *SHEET,
        *BITSET_COLUMNS,
        (F.col("row_count") - F.bit_count("marked")).alias("repeats"),
        F.col("strangers").alias("unknown_person"),
        F.when(F.col("is_stray"), known_people).otherwise(0).alias("unknown_group"),
        F.when(F.col("is_stray"), 0).otherwise(known_people).alias("accepted"),
    )


def _get_accepted_marks(sheets: DataFrame) -> DataFrame:
    accepted = sheets.withColumn("marked", F.col("accepted"))
    return from_sheets(in_date_ranges(accepted))


def _get_quarantined_marks(marks: DataFrame, sheets: DataFrame) -> DataFrame:
    unmatched_sheets = sheets.unpivot(
        [*SHEET, "present", "absent"], UNKNOWN_REFERENCE_OUTCOMES, "outcome", "marked"
    )
    # Sheets do not track duplicates per person, so count those few from the source rows.
    block_key = [*MEETING_KEY, "person_block"]
    blocks_with_duplicates = sheets.where(F.col("repeats") > 0).select(block_key)
    duplicates = (
        filter_bloom_matches(
            marks.select("*", person_block()), blocks_with_duplicates, block_key
        )
        .groupBy(marks.columns)
        .agg(F.lit("repeat").alias("outcome"), (F.count("*") - 1).alias("copies"))
        .where(F.col("copies") > 0)
    )
    unmatched_marks = from_sheets(
        unmatched_sheets.where(F.col("marked") != 0), "outcome"
    )
    return duplicates.unionByName(unmatched_marks.withColumn("copies", F.lit(1)))


def _count_outcomes(sheets: DataFrame) -> DataFrame:
    outcome_counts = sheets.select(
        *DAY_KEY,
        is_after_day("marked_at", "meet_date").alias("is_late"),
        F.col("repeats").alias("repeat"),
        *(
            F.bit_count(outcome).alias(outcome)
            for outcome in (*UNKNOWN_REFERENCE_OUTCOMES, "accepted")
        ),
    )
    late_rows = F.when(F.col("is_late"), F.col("rows")).otherwise(0)
    return (
        outcome_counts.unpivot([*DAY_KEY, "is_late"], None, "outcome", "rows")
        .where(F.col("rows") > 0)
        .groupBy(*DAY_KEY, "outcome")
        .agg(F.sum("rows").alias("row_count"), F.sum(late_rows).alias("late_rows"))
    )


def ingest_attendance(
    spark: SparkSession, source: Target, output: str | None = None
) -> DataFrame:
    """Deduplicate the exported marks by key and load them into ``attendance_landed``.

    The table is partitioned by ``meet_date``. An export overwrites only the days it contains for
    each tenant, so the load is idempotent. Duplicates and marks referencing unknown people or
    groups go to ``attendance_quarantine`` with their ``outcome``, where identical rows are stored
    once with a count in ``copies``. Returns the row counts per day and outcome.
    """
    warehouse = open_warehouse(spark, source, output, reads=["person", "grp"])
    warehouse.source.check_required_values("attendance")
    marks = warehouse.source.attendance
    sheets = materialize(
        _classify_sheets(warehouse.tables().replacing(attendance=marks))
    )
    days = Scope(sheets.select(DAY_KEY).distinct(), BY_DATE)
    landed = _get_accepted_marks(sheets)
    if LANDED_MARKS in warehouse:
        other_tenant_rows = days.beside(warehouse.read_near(LANDED_MARKS, days))
        landed = landed.union(rebalance_by_partition(other_tenant_rows, BY_DATE))
    with warehouse.transaction():
        warehouse.replace(
            QUARANTINED_MARKS, _get_quarantined_marks(marks, sheets), days
        )
        warehouse.write_partitions(LANDED_MARKS, landed, BY_DATE, days.partitions)
    return _count_outcomes(sheets)


def ingest_people_dump(
    spark: SparkSession, source: Target, dump: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``person`` with the tab-separated files in the ``dump`` folder; return the table.

    Lines with the wrong field count or an unparseable value are written unchanged to
    ``person_quarantine``, with the reason in ``problem``.
    """
    warehouse = open_warehouse(spark, source, output, reads=["person"])
    lines = materialize(read_people_dump(spark, dump))
    is_valid = F.col("problem").isNull()
    with warehouse.transaction():
        warehouse.write_table("person", lines.where(is_valid))
        warehouse.write(
            QUARANTINED_PEOPLE, lines.where(~is_valid).select("line", "problem")
        )
    return warehouse.read("person")
