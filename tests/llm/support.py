"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' intermediate and output columns, plus some edge cases.
CONFLICTING_COLUMNS = (
    "_key _share _rest _places _page _range _serial key row node digest size length rank count "
    "copies kept ids piece start site line lines score found weight payload vector Level a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne su ta ri po de fu"
) -> str:
    """Generate ``num_words`` synthetic words in which no 5-gram is likely to repeat."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = "\n".join(generate_text(f"long {line}", 60) for line in range(3000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "12 34 ... !!",
    "two\u00a0words\u2003only  here\r\nand\x1cthere ",
    "e\u0301 ΟΔΟΣ İstanbul 日本語 😀 \u0301x \ufffd\x00",
    "it's  <|endoftext|>  <|startoftext|>we'll \n go\n\n ",
    "same line\nsame line\n\n\n same line\n- item ...",
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame, adding ``CONFLICTING_COLUMNS``. Missing values are null."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def make_edge_case_documents() -> list[tuple]:
    """Return all edge-case texts and a very long one, with null and duplicate ids, sources and rows."""
    rows = [
        (doc_id, text, None, [None, "", "a"][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (50, generate_text("twice", 70), "xx", "a")
    extra_rows = [
        (None, generate_text("no id", 60)),
        (None, None),
        (-(2**63), LONG_TEXT, "xx", "b"),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (50, generate_text("same id", 55), "xx", "b"),
        *extra_rows,
    ]
