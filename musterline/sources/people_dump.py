"""Reader for tab-separated database dumps of the ``person`` table.

A dump is UTF-8, has one line per person and no header, and lists the columns in table order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from musterline.functions.text import unescape_field
from musterline.sources.schemas import ID, SCHEMAS, TEXT, TIME

NULL = "\\N"
# A cast alone would also accept padded numbers, date-only values and timestamps with a time zone.
PATTERNS = {
    ID: r"\A-?\d+\z",
    TIME: r"\A[+-]?\d{4,6}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z",
}
FIELDS = SCHEMAS["person"].fields


def _parse_cell(cell: Column, field: StructField) -> Column:
    """Parse a cell as the field's type, returning null for the null marker or a malformed value."""
    if field.dataType == TEXT:
        has_invalid_escape = F.regexp_replace(cell, r"\\[\\tnr]", "").contains("\\")
        return F.when(~has_invalid_escape, unescape_field(cell))
    return F.when(cell.rlike(PATTERNS[field.dataType]), cell.try_cast(field.dataType))


def read_people_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line into a person row, setting ``problem`` and ``line`` for malformed records."""
    lines = spark.read.schema("line string").text(folder)
    cells = [F.get("cells", index) for index in range(len(FIELDS))]
    parsed_df = lines.withColumn("cells", F.split("line", "\t")).withColumns(
        {field.name: _parse_cell(cell, field) for cell, field in zip(cells, FIELDS)}
    )
    parse_error = F.when(~F.is_valid_utf8("line"), "not UTF-8")
    parse_error = parse_error.when(F.size("cells") != len(FIELDS), "wrong field count")
    for cell, field in zip(cells, FIELDS):
        expects_value = (cell != NULL) if field.nullable else F.lit(True)
        parse_error = parse_error.when(
            F.isnull(field.name) & expects_value, f"unreadable {field.name}"
        )
    malformed_line = F.when(F.col("problem").isNotNull(), F.col("line"))
    return parsed_df.withColumn("problem", parse_error).select(
        *SCHEMAS["person"].names, "problem", malformed_line.alias("line")
    )
