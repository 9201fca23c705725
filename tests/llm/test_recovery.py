"""Tests that results stay correct when tasks fail partway through and Spark retries them."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from limnoflow.llm import tasks, token_files
from limnoflow.llm.vocabularies import read_ranks, resolve_vocabulary_path
from limnoflow.session import start_session
from tests.llm.corpus import make_documents_df, make_tiktoken_encoder, write_corpus
from tests.llm.test_pipeline import CLEAN_DOCS, ROWS, EXPECTED_RETAINED_DOCS


def run_with_dying_tasks(folder: Path):
    """Run the pipeline and write token files, failing each Python task once on its second batch."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    spark = start_session("local[2,2]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    original_write_shard = token_files._write_shard
    batches_seen = []

    def fail_once(batch=None):
        batches_seen.append(None)
        task_context = TaskContext.get()
        if len(batches_seen) == 2 and task_context.attemptNumber() == 0:
            (folder / f"died-{task_context.stageId()}").touch()
            raise OSError("a made-up failure")
        return batch

    tasks.release_memory = fail_once
    token_files._write_shard = lambda *args: original_write_shard(
        *args[:-1], map(fail_once, args[-1])
    )

    packed_df = corpus_pipeline.run(spark, write_corpus(folder, ROWS))
    docs = make_documents_df(spark, CLEAN_DOCS.items())
    output_dir = f"{folder}/tokens"
    token_files.write_token_files(
        docs, output_dir, resolve_vocabulary_path("word_bpe_49k.json"), end_id=1
    )
    tokens_df = token_files.read_token_files(spark, output_dir).select("doc_id", "ids")
    return dict(packed_df.groupBy("doc_id").sum("n_tokens").collect()), sorted(
        tokens_df.collect()
    )


@pytest.fixture(scope="module")
def outcome(tmp_path_factory):
    """Run the failure scenario in a subprocess, since task retries need their own Spark session."""
    folder = tmp_path_factory.mktemp("recovery")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return folder, *pool.submit(run_with_dying_tasks, folder).result()


def test_pipeline_packs_retained_tokens_exactly_once_after_retries(outcome):
    folder, packed_counts, _ = outcome
    encode = make_tiktoken_encoder(
        read_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    ).encode_ordinary
    assert len(list(folder.glob("died-*"))) >= 2 * len(corpus_pipeline.STAGES)
    assert packed_counts == {
        doc: len(encode(text)) + 1 for doc, text in EXPECTED_RETAINED_DOCS.items()
    }


def test_ignores_partially_written_token_files(outcome):
    folder, _, token_rows = outcome
    encode = Tokenizer.from_file(resolve_vocabulary_path("word_bpe_49k.json")).encode
    manifest_text = "".join(
        part.read_text() for part in folder.glob("tokens/manifest/*.json")
    )
    assert any(shard.stem not in manifest_text for shard in folder.glob("tokens/*.bin"))
    assert token_rows == [
        (doc, [*encode(text, add_special_tokens=False).ids, 1])
        for doc, text in CLEAN_DOCS.items()
    ]
