"""Tests that each pipeline stage is applied and that clean documents pass through unchanged."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from limnoflow.llm.packing import token_counts
from limnoflow.llm.vocabularies import resolve_vocabulary_path
from limnoflow.sources.folders import HadoopFolder, get_shared_root
from tests.llm.corpus import make_documents_df, make_prose, write_corpus

CLEAN_DOCS = {doc: make_prose(doc, 300) for doc in range(10)} | {
    10: make_prose(10, 40_000)
}
PASSAGE = CLEAN_DOCS[2][500:1200]
INJECTED_DOCS = {20: None, 21: "", 22: "1 2 3", 23: CLEAN_DOCS[0]}
INJECTED_DOCS |= {24: f"{CLEAN_DOCS[1]} lo", 25: f"mi<{PASSAGE}>tu"}
ROWS = [
    (doc, text, "aa")
    for doc, text in [*CLEAN_DOCS.items(), *INJECTED_DOCS.items(), (3, CLEAN_DOCS[3])]
]
ROWS += [(None, make_prose("no id"), None)]
EXPECTED_RETAINED_DOCS = CLEAN_DOCS | {25: "mi<>tu", None: make_prose("no id")}


def test_each_stage_removes_expected_documents(spark, tmp_path):
    docs = make_documents_df(spark, ROWS).withColumn(
        "n_chars", length("text").cast("long")
    )
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.dtypes == docs.dtypes
        before, after = (
            Counter(row.doc_id for row in df.collect()) for df in (docs, output_df)
        )
        removed_ids[name], docs = sorted(before - after), output_df
    assert removed_ids == {
        "language_id": [20, 21, 22],
        "exact_dedup": [3, 23],
        "near_dedup": [24],
        "suffix_dedup": [],
    }
    assert {row.doc_id: row.text for row in docs.collect()} == EXPECTED_RETAINED_DOCS
    assert docs.where(col("n_chars") != length("text")).isEmpty()


def test_full_run_packs_retained_documents_and_keeps_only_stage_outputs(
    spark, tmp_path
):
    shared_folder = HadoopFolder(spark, get_shared_root(spark))
    existing_names = set(shared_folder.names())
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, ROWS))
    assert len(set(shared_folder.names()) - existing_names) == len(
        corpus_pipeline.STAGES
    )
    retained_df = make_documents_df(spark, EXPECTED_RETAINED_DOCS.items())
    expected_df = token_counts(
        retained_df, resolve_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    assert dict(packed_df.groupBy("doc_id").sum("n_tokens").collect()) == dict(
        expected_df.collect()
    )


@pytest.mark.parametrize(
    "name, n_left", list(zip(dict(corpus_pipeline.STAGES), [0, 1, 3, 4, 4]))
)
def test_each_stage_handles_blank_rows_and_empty_input(spark, tmp_path, name, n_left):
    stage = dict(corpus_pipeline.STAGES)[name]
    blank_df = make_documents_df(spark, [(None, None), (1, ""), (1, ""), (2, None)])
    assert stage(spark, blank_df, str(tmp_path)).count() == n_left
    assert stage(spark, make_documents_df(spark, []), str(tmp_path)).count() == 0


def test_language_filter_does_not_empty_unlabeled_corpus(spark, tmp_path, caplog):
    docs = make_documents_df(spark, [(1, make_prose(1)), (2, "12 34"), (3, None)])
    filtered_df = corpus_pipeline.language_id(spark, docs, str(tmp_path))
    assert [row.doc_id for row in filtered_df.collect()] == [
        1
    ] and "none is dropped" in caplog.text
