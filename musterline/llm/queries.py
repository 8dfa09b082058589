"""Run the corpus operators with default settings on a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.llm import (
    boilerplate,
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    token_files,
    warc,
)
from musterline.llm.tokens import tokenizer_path
from musterline.sources.scratch import new_scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, failed rules, and whether it passes the standard policy."""
    results_df = quality.build_quality_results(read_table(spark, folder, "documents"))
    metric_columns = list(quality.MEASUREMENTS)
    return quality.apply_policy(results_df).select(
        "doc_id",
        *metric_columns[:5],
        (~quality.BASE_POLICY.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "policy_version",
        "failure_bits",
        *metric_columns[5:],
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    return packing.assign_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``pack_documents`` on all documents."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_dir)


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return each record's metadata."""
    output = output or new_scratch_folder(spark)
    warc.write_warc(read_table(spark, folder, "pages"), output)
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = warc.read_warc(spark, output).withColumns(payload_columns)
    metadata_df = records.select(
        "page_id", "record_type", "record_id", "refers_to_record", *payload_columns
    )
    resolved_df = warc.resolve_revisits(metadata_df, list(payload_columns))
    return resolved_df.select("page_id", *payload_columns, "record_type", "refers_to")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is retained."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, folder, "documents")
    )


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines repeated within each document's source and report the dropped line numbers."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    boilerplate_lines = boilerplate.find_boilerplate(docs)
    return boilerplate.drop_boilerplate_lines(
        docs, boilerplate_lines, report_as="dropped_lines"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out."""
    docs = read_table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = language.fit_language_model(docs.where(fold != 0))
    return language.identify_languages(docs, model).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "ambiguous",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search(index, embeddings.where("vec_id % 100 = 0"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contribution to a data mix with source weights cycling 1, 2, 3."""
    docs = read_table(spark, folder, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs))


def stored_tokens(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's position and checksum."""
    output = output or new_scratch_folder(spark)
    docs = read_table(spark, folder, "documents")
    tokenizer_file = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    token_files.write_token_files(docs, output, tokenizer_file, end_id=2)
    return token_files.read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
