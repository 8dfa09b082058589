"""Tests that results are unchanged when tasks fail midway and the library is not installed on executors."""

import multiprocessing
import os
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame

from musterline import build_session
from musterline.llm import mixing, quality, token_files, warc
from musterline.llm.queries import pack_documents
from musterline.llm.tokens import tokenizer_path
from tests.llm.support import DOCUMENT_SCHEMA, make_df, generate_text
from tests.support import to_multiset

ROWS = [
    (n, generate_text(n % 25, 200 + n % 25), "xx", f"source {n % 4}") for n in range(40)
]


def collect_results(docs_df: DataFrame, folder: Path) -> dict[str, Counter]:
    spark = docs_df.sparkSession
    archive_dir = f"{folder}/archives"
    token_dir = f"{folder}/tokens"
    warc.write_warc(
        docs_df.selectExpr("doc_id AS page_id", "source AS url", "text AS html"),
        archive_dir,
    )
    token_files.write_token_files(
        docs_df, token_dir, tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return {
        "records": to_multiset(
            warc.read_warc(spark, archive_dir), "page_id", "record_type", "payload"
        ),
        "tokens": to_multiset(token_files.read_token_files(spark, token_dir)),
        "ledger": to_multiset(quality.build_quality_results(docs_df)),
        "mix": to_multiset(mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df))),
        "pieces": to_multiset(pack_documents(docs_df)),
    }


def results_after_failures(folder: Path) -> dict[str, Counter]:
    """Run Spark outside the repository, failing each task's first attempt after it has emitted rows."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure that is made up for the test")

    os.chdir(folder)
    os.environ.pop("PYTHONPATH", None)
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": f"{folder}/all share",
    }
    with build_session("local[3,2]", spark_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        docs_df = make_df(spark, ROWS).select(DOCUMENT_SCHEMA.names)
        return collect_results(
            docs_df.mapInArrow(fail_first_attempt, docs_df.schema), folder / "retried"
        )


def test_task_retries_do_not_change_results(spark, tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        retry_future = pool.submit(results_after_failures, tmp_path)
        assert (
            collect_results(make_df(spark, ROWS), tmp_path / "undisturbed")
            == retry_future.result()
        )
