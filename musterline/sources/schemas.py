"""The declared schemas of an export's twelve tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
# Parquet types that can be read losslessly as the declared type. Instants become UTC timestamps.
COMPATIBLE_TYPES = {
    ID: (INT, ShortType(), ByteType()),
    INT: (ShortType(), ByteType()),
    TIME: (TimestampType(),),
}
# Sentinel defaults that distinguish a column missing from a file from an all-null column.
MISSING_COLUMN_SENTINELS = {
    ID: "-9223372036854775783L",
    INT: "-2147483629",
    TEXT: "'missing column 7c1f0e52'",
    DATE: "DATE '9876-05-04'",
    TIME: "TIMESTAMP_NTZ '9876-05-04 03:02:01.123456'",
}


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a schema that makes Spark fill missing columns with their type's sentinel value."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": MISSING_COLUMN_SENTINELS[field.dataType]},
            )
            for field in schema
        ]
    )


def _build_schema(never_null: str, **columns: DataType) -> StructType:
    required = never_null.split()
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


SCHEMAS = {
    "unit": _build_schema(
        never_null="unit_id tenant_id",
        unit_id=ID,
        tenant_id=ID,
        unit_name=TEXT,
        recording_days=INT,
    ),
    "grp_category": _build_schema(
        never_null="category_id tenant_id",
        category_id=ID,
        tenant_id=ID,
        category_name=TEXT,
        parent_id=ID,
    ),
    "grp": _build_schema(
        never_null="group_id tenant_id",
        group_id=ID,
        tenant_id=ID,
        group_name=TEXT,
        category_id=ID,
        is_archived=INT,
        owner_id=ID,
        show_add_family=TEXT,
        share_member_details=INT,
        recording_days=INT,
    ),
    "status_option": _build_schema(
        never_null="status_id tenant_id status_kind",
        status_id=ID,
        tenant_id=ID,
        status_kind=TEXT,
        status_label=TEXT,
        sort_rank=INT,
        is_default=INT,
        require_unit=INT,
    ),
    "custom_field": _build_schema(
        never_null="field_id tenant_id",
        field_id=ID,
        tenant_id=ID,
        field_name=TEXT,
        sort_rank=INT,
        field_type=TEXT,
        allow_multiple=INT,
        tooltip=TEXT,
    ),
    "custom_field_option": _build_schema(
        never_null="option_id tenant_id",
        option_id=ID,
        tenant_id=ID,
        field_id=ID,
        option_value=TEXT,
        sort_rank=INT,
    ),
    "person": _build_schema(
        never_null="person_id tenant_id",
        person_id=ID,
        tenant_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        unit_id=ID,
        status_id=ID,
        created_at=TIME,
    ),
    "custom_field_value": _build_schema(
        never_null="person_id tenant_id field_id",
        person_id=ID,
        tenant_id=ID,
        field_id=ID,
        option_id=ID,
    ),
    "membership": _build_schema(
        never_null="person_id tenant_id group_id",
        person_id=ID,
        tenant_id=ID,
        group_id=ID,
        status_id=ID,
        created_at=TIME,
    ),
    "attendance": _build_schema(
        never_null="person_id tenant_id group_id meet_date marked_at",
        person_id=ID,
        tenant_id=ID,
        group_id=ID,
        meet_date=DATE,
        present=INT,
        checkin_id=ID,
        marked_at=TIME,
    ),
    "group_headcount": _build_schema(
        never_null="group_id tenant_id meet_date",
        group_id=ID,
        tenant_id=ID,
        meet_date=DATE,
        headcount=INT,
    ),
    "unit_headcount": _build_schema(
        never_null="unit_id tenant_id meet_date",
        unit_id=ID,
        tenant_id=ID,
        meet_date=DATE,
        headcount=INT,
    ),
}


def find_schema_mismatches(table: str, actual_schema: StructType) -> list[str]:
    """Return a message for each declared column that is missing or has an incompatible type."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    mismatches = []
    for field in SCHEMAS[table]:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            mismatches.append(f"{table}.{field.name} is missing")
        elif actual_type not in (
            field.dataType,
            *COMPATIBLE_TYPES.get(field.dataType, ()),
        ):
            expected_type = field.dataType.simpleString()
            mismatches.append(
                f"{table}.{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    return mismatches
