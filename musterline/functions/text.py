"""Name normalization for matching, plus unescaping and timestamp formatting for text dumps."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BACKSLASH = "\\"
# Control characters mapped to their escape sequences in a tab-separated dump.
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to lowercase Unicode NFC, collapsing and trimming whitespace."""

    # Use a UDF because Spark has no Unicode normalization and its lowercasing follows the JVM locale.
    @F.pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return F.trim(F.regexp_replace(to_nfc_lowercase(name), "[ \t\n\r]+", " "))


def unescape_field(text: Column) -> Column:
    """Unescape backslashes, tabs and line endings in a dump field."""

    def unescape_control_chars(part: Column) -> Column:
        for char, escaped in ESCAPES.items():
            part = F.replace(part, F.lit(escaped), F.lit(char))
        return part

    # Split on escaped backslashes first so that a letter after one is not read as an escape sequence.
    parts = F.transform(F.split(text, r"\\\\"), unescape_control_chars)
    return F.when(text.contains(BACKSLASH), F.array_join(parts, BACKSLASH)).otherwise(
        text
    )


def format_timestamp_ntz(timestamp: Column) -> Column:
    """Format a ``TIMESTAMP_NTZ`` as ``yyyy-MM-dd HH:mm:ss``.

    ``date_format`` would convert via the session time zone and shift times in a daylight saving gap.
    """
    return F.substring_index(timestamp.cast("string"), ".", 1)
