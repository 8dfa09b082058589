"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's full output, and the corpus directory.
All but the last return the ``documents`` columns and pass any other columns through unchanged.
Null ids and sources are treated as regular values, duplicate rows count as copies, texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.llm import boilerplate, language, mixing, near_duplicates
from musterline.llm.frames import WORD_PATTERN, stored
from musterline.llm.queries import pack_documents, read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between languages.

    The language model is fitted on documents with a ``lang`` label. If none are labelled, every
    text that contains a letter is kept.
    """
    return language.drop_ambiguous_documents(docs, language.fit_language_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents left with no words.

    Exact duplicates count as one page, so a heavily duplicated document reaches the next stage intact.
    """
    lines = boilerplate.find_boilerplate(docs, count_copies_once=True)
    cleaned = boilerplate.drop_boilerplate_lines(docs, lines).where(
        F.col("text").rlike(WORD_PATTERN)
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, 1, 2, 3 ... Upsampled documents are repeated."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row, including duplicates, into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
