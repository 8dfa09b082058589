"""End-to-end tests on synthetic documents, checking that every pipeline stage takes effect."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from musterline.llm.frames import stored
from tests.llm.support import make_df, make_edge_case_documents, generate_text
from tests.support import to_multiset, to_sorted_rows

OTHER_LANGUAGE_SYLLABLES = "zu wy xe qo vy ja"


def test_each_stage_transforms_previous_stage_output(spark):
    rows = [
        (100 + n, f"{generate_text(n, 50)}\nsi te fo ot", "xx", "a") for n in range(12)
    ]
    rows += [
        (200 + n, generate_text(n, 50, OTHER_LANGUAGE_SYLLABLES), "yy", "b")
        for n in range(6)
    ]
    rows += [
        (300 + n, generate_text(0, 50, OTHER_LANGUAGE_SYLLABLES), "yy", "b")
        for n in range(5)
    ]
    rows += [
        (400, generate_text(1, 51, OTHER_LANGUAGE_SYLLABLES), None, "b"),
        (401, "si te fo ot", "xx", "a"),
        (402, "42"),
    ]
    docs_df = make_df(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], "")))
    _, language_filtered_df, cleaned_df, deduplicated_df, mixed_df, packed_df = results

    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    assert to_multiset(docs_df, "doc_id") - to_multiset(
        language_filtered_df, "doc_id"
    ) == {(402,): 1}
    assert to_multiset(language_filtered_df, "doc_id") - to_multiset(
        cleaned_df, "doc_id"
    ) == {(401,): 1}
    first_doc_rows = to_sorted_rows(cleaned_df.where("doc_id = 100"), "text", "n_chars")
    assert first_doc_rows == [(generate_text(0, 50), len(generate_text(0, 50)))]
    assert to_sorted_rows(deduplicated_df, "doc_id") == [
        (n,) for n in (*range(100, 112), *range(200, 206))
    ]
    assert to_multiset(mixed_df, "source") == {("a",): 6, ("b",): 12}
    assert to_multiset(packed_df, "doc_id") == to_multiset(mixed_df, "doc_id")


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, rows):
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() == (not rows)
    assert packed_df.where("offset + length > 2048").isEmpty()
