"""Attendance group memberships, updated incrementally per person instead of by a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.keys import PERSON_KEY
from musterline.operators.joins import union_all
from musterline.operators.memberships import build_attendance_memberships
from musterline.operators.scopes import BY_TENANT
from musterline.sources.tables import Tables
from musterline.streaming.live_table import StreamSource, StatefulLiveTable

SOURCE_METADATA_COLUMNS = ("file_modification_time", "file_path", "row_index")


class LiveMemberships(StatefulLiveTable):
    """Maintains every eligible person's status in each attendance group.

    The state holds each person's latest record and their distinct field values (the rows with a
    ``field_id``), so either may arrive first. A person's latest record is their last row in the
    most recently modified file, regardless of which micro-batch delivers it.
    """

    name = "live_memberships"
    key = PERSON_KEY
    partitioning = BY_TENANT

    def changes(self) -> DataFrame:
        people = self.arriving(
            "person", *(f"_metadata.{column}" for column in SOURCE_METADATA_COLUMNS)
        )
        details = F.struct(
            *SOURCE_METADATA_COLUMNS, "unit_id", "status_id", "created_at"
        )
        field_values = self.arriving("custom_field_value").where(
            F.col("option_id").isNotNull()
        )
        return union_all(
            people.select(*PERSON_KEY, details.alias("details")), field_values
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*PERSON_KEY, "field_id", "option_id").agg(
            F.max("details").alias("details")
        )

    def derive(self, state_df: DataFrame, tables: Tables) -> DataFrame:
        scoped_tables = tables.replacing(
            person=state_df.where("details IS NOT NULL").select(
                *PERSON_KEY, "details.*"
            ),
            custom_field_value=state_df.where("details IS NULL").drop("details"),
        )
        return build_attendance_memberships(scoped_tables).drop("status_id")


def stream_memberships(
    spark: SparkSession,
    source: StreamSource,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Put people into the attendance groups as soon as they or their secondary units arrive."""
    return LiveMemberships(spark, source, output, files_per_batch).run(every)
