"""Tests for the BPE transducer, checked against tiktoken, and for streaming decoding."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from limnoflow.llm import queries
from limnoflow.llm.bpe import BytePairCodec, TokenDecoder, Transducer, Utf8StreamDecoder
from limnoflow.llm.vocabularies import WordCache, read_ranks, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_tiktoken_encoder,
    with_doc_ids,
    to_sorted_tuples,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from([*"thers'l 0\n\t.-é漢😀", "\x1c", "\x85", "\xa0", " ", "　"])
)


@pytest.fixture(scope="module")
def ranks_file():
    return resolve_vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    """Return our encoder, with tiny caches to force evictions, and the tiktoken reference."""
    ranks = read_ranks(resolve_vocabulary_path(request.param))
    transducer = Transducer(ranks, max_transitions=300)
    return WordCache(
        lambda words: list(map(transducer.encode, words)), 20
    ), make_tiktoken_encoder(ranks)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.one_of(
            EDGE_CASE_TEXT_STRATEGY, st.text(st.characters(exclude_categories=["Cs"]))
        )
    )
)
@example(texts=["ends in\n\n", "0", "", " ", "a"])
def test_token_ids_match_tiktoken(encoders, texts):
    encoder, reference = encoders
    actual = encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert actual == [reference.encode_ordinary(text) for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=60),
)
def test_token_ids_match_tiktoken_for_arbitrary_ranks(tokens, text):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert Transducer(ranks).encode(text) == make_tiktoken_encoder(
        ranks
    ).encode_ordinary(text)


def test_pretokenization_matches_tiktoken_for_every_character():
    # Any byte merges with a following "a", "0" or "!", but only within one match of the pattern.
    vocabulary = [
        bytes([byte, *suffix])
        for suffix in (b"", b"a", b"0", b"!")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    for separator in ("a\n", "0\n", "!\n"):
        text = separator.join(characters)
        assert np.array_equal(
            Transducer(ranks).encode(text),
            make_tiktoken_encoder(ranks).encode_ordinary(text),
        )


def test_lookahead_is_bounded_for_very_long_word(ranks_file):
    transducer = Transducer(read_ranks(ranks_file))
    state = b""
    max_lookahead = 0
    for byte in b"internationalisation" * 200 + b"a" * 2000:
        state, _ = transducer.transition(state, byte)
        max_lookahead = max(max_lookahead, len(state))
    assert max_lookahead < 40


@given(
    st.lists(st.one_of(st.binary(max_size=3), EDGE_CASE_TEXT_STRATEGY.map(str.encode))),
    st.integers(1, 5),
)
def test_utf8_decoding_is_independent_of_chunk_size(parts, chunk_size):
    data = b"".join(parts)
    decoder = Utf8StreamDecoder()
    decoded = [
        decoder.feed(data[i : i + chunk_size]) for i in range(0, len(data), chunk_size)
    ]
    assert "".join(decoded) + decoder.close() == data.decode(errors="replace")


def test_stream_emits_multibyte_character_on_its_last_token(ranks_file):
    ranks = read_ranks(ranks_file)
    ids = [[ranks[bytes([byte])]] for byte in "a😀".encode() + b"\xe6"]
    assert list(TokenDecoder(ranks).stream(ids)) == ["a", "", "", "", "😀", "", "�"]


def test_edge_case_rows_round_trip(cramped_spark, ranks_file):
    codec = BytePairCodec(cramped_spark, ranks_file)
    reference = make_tiktoken_encoder(read_ranks(ranks_file))
    rows = [*with_doc_ids(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]
    encoded_df = make_documents_df(cramped_spark, rows).withColumn(
        "ids", codec.encode()
    )
    actual = encoded_df.select("doc_id", "ids", codec.decode("ids")).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (i, reference.encode_ordinary(t or ""), t or "") for i, t in rows
    )
    assert make_documents_df(cramped_spark, []).select(codec.encode()).collect() == []


def test_decode_handles_null_and_unknown_ids(spark, ranks_file):
    df = spark.createDataFrame(
        [(None,), ([64, None, -1, 99_999, 65],)], "ids array<int>"
    )
    actual = df.select(BytePairCodec(spark, ranks_file).decode("ids")).collect()
    assert [row[0] for row in actual] == [None, "a���b"]


def test_sample_documents(spark, sample_dir, ranks_file):
    reference = make_tiktoken_encoder(read_ranks(ranks_file))
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = np.array(reference.encode_ordinary(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
