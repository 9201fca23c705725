"""Tests for token files against full-text encoding with the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from limnoflow.llm import queries
from limnoflow.llm.token_files import (
    _build_encoder,
    read_token_files,
    write_token_files,
)
from limnoflow.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_doc_ids,
    to_sorted_tuples,
    make_prose,
)

TEXT_FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u0301\u2028~'sΣİ0.<", " the", " ~"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(exclude_categories=["Cs"])
).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_vocabulary_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoders(tokenizer_file):
    return [
        _build_encoder(Tokenizer.from_file(tokenizer_file), by_word)
        for by_word in (True, False)
    ]


def reference_token_layout(rows, tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), ids
        start += len(ids)


def test_sample_documents_match_reference(spark, sample_dir, tokenizer_file):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    rows = zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    expected = [
        (*index_entry, zlib.crc32(np.array(ids, "<u4")))
        for *index_entry, ids in reference_token_layout(rows, tokenizer_file, 1)
    ]
    assert to_sorted_tuples(
        queries.token_files(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("end_id, width, by_word", [(1, 2, True), (70_000, 4, False)])
def test_round_trips_edge_case_rows_across_shards(
    spark, tmp_path, tokenizer_file, end_id, width, by_word
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    texts = [*EDGE_CASE_TEXTS, *(make_prose(seed, seed) for seed in range(40))]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *with_doc_ids(texts)]
    output_dir = tmp_path / "token files"
    docs = make_documents_df(session, rows[::-1])
    manifest = write_token_files(
        docs, str(output_dir), tokenizer_file, end_id, by_word
    ).collect()
    # Simulate a partially written shard left behind by a lost executor.
    (output_dir / "shard-000001-lost.bin").write_bytes(b"half written")

    expected = list(reference_token_layout(rows, tokenizer_file, end_id))
    assert to_sorted_tuples(
        read_token_files(session, str(output_dir)).collect()
    ) == to_sorted_tuples(expected)
    assert len(manifest) > 3 and {shard.width for shard in manifest} == {width}
    token_arrays = [
        np.memmap(output_dir / f"{shard.shard}.bin", f"<u{width}", "r")
        for shard in manifest
    ]
    offsets = [
        np.fromfile(output_dir / f"{s.shard}.idx", "<u8")[:-1] + s.base
        for s in manifest
    ]
    assert np.concatenate(token_arrays).tolist() == [
        token for row in expected for token in row[3]
    ]
    assert np.concatenate(offsets).tolist() == [row[1] for row in expected]


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    per_word_ids, full_text_ids = (
        encode(pa.array(texts, pa.string())).to_pylist() for encode in encoders
    )
    assert per_word_ids == full_text_ids


@pytest.mark.parametrize("as_text, n_ends", [(False, 2), (True, 1)])
def test_handles_literal_end_token_in_text(
    spark, tmp_path, tokenizer_file, as_text, n_ends
):
    end_id = Tokenizer.from_file(tokenizer_file).token_to_id("<|endoftext|>")
    docs = make_documents_df(spark, [(1, "Texts end in <|endoftext|> here.")])
    write_token_files(
        docs, str(tmp_path), tokenizer_file, end_id, True, specials_as_text=as_text
    )
    assert read_token_files(spark, str(tmp_path)).first().ids.count(end_id) == n_ends


def test_writes_empty_corpus_and_refuses_to_overwrite_it(
    spark, tmp_path, tokenizer_file
):
    write_token_files(make_documents_df(spark, []), str(tmp_path), tokenizer_file, 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, [(1, "x")]), str(tmp_path), tokenizer_file, 1
        )


def test_per_word_encoding_rejects_context_dependent_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(path := f"{tmp_path}/stripping.json")
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), path, 1, by_word=True
        )


def test_fails_fast_on_path_accessible_only_to_spark(spark, tmp_path, tokenizer_file):
    # Use a fake Hadoop mount table as the default file system so that bare paths are not local.
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.far.link./tokens", tmp_path.as_uri())
    session.conf.set("fs.defaultFS", "viewfs://far")
    for output_dir in ("viewfs://far/tokens/all", "/tokens/all"):
        with pytest.raises(ValueError, match="cannot reach"):
            write_token_files(
                make_documents_df(session, [(1, "text")]), output_dir, tokenizer_file, 1
            )
    assert not list(tmp_path.iterdir())
