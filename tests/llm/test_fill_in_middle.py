"""Tests that fill-in-the-middle examples match Python and SQL references and round-trip exactly."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from limnoflow.llm import queries
from limnoflow.llm.fill_in_middle import (
    UNIT_PATTERNS,
    InfillingConfig,
    fill_in_middle,
    restore_text,
    find_unit_ends,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_doc_ids,
    to_sorted_tuples,
    run_reference_sql,
)
from tests.support import assert_same_rows

SPLIT_PATTERNS = {
    "character": r"(?s)(?<=.)",
    "word": r"(?<=[ \n])(?=[^ \n])",
    "line": r"(?<=\n)",
}


def split_into_units(text, unit):
    return list(filter(None, re.split(SPLIT_PATTERNS[unit], text)))


def reference_fill_in_middle(doc_id, text, config):
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    units = split_into_units(text, config.unit)
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    if (
        not text
        or any(m in text for m in config.markers)
        or draws[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    segments = [
        "".join(segment) for segment in (units[:start], units[end:], units[start:end])
    ]
    marked = {
        name: marker + segment
        for name, marker, segment in zip("psm", config.markers, segments)
    }
    form = "spm" if draws[3] % 100 < config.suffix_first_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        *map(len, segments[::2]),
        "".join(map(marked.get, form)),
        text,
    )


def assert_matches_reference(spark, rows, config):
    examples_df = fill_in_middle(make_documents_df(spark, rows), config)
    actual = examples_df.select(
        "*", restore_text(col("output"), col("form"), config)
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_fill_in_middle(doc_id, text or "", config) for doc_id, text in rows
    )
    return actual


def test_sample_documents(spark, sample_dir):
    actual = queries.infilling_examples(spark, sample_dir).toArrow()
    assert_same_rows(
        actual, run_reference_sql(queries.INFILLING_DIGESTS_SQL, sample_dir)
    )


def test_edge_case_rows_and_empty_table(spark):
    marker_like_texts = ["<", "P>", "<<S<M M>>", "a <P> b", "<S>", "<M>", "😀"] * 20
    rows = with_doc_ids([*EDGE_CASE_TEXTS, "é😀\n" * 400_000, *marker_like_texts])
    actual = assert_matches_reference(
        spark, [*rows, (None, "no id"), *[(-5, "twice")] * 2], InfillingConfig()
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert any(row.middle_chars == 0 for row in actual)
    assert assert_matches_reference(spark, [], InfillingConfig()) == []


@pytest.mark.parametrize("unit", ["word", "line"])
def test_custom_units_rates_and_markers(spark, unit):
    config = InfillingConfig(unit, 100, 50, seed=7, markers=("[pre]", "[suf]", "[mid]"))
    actual = assert_matches_reference(
        spark, with_doc_ids([" one <P> two\n\nthree  four\nfive"] * 40), config
    )
    assert {row.form for row in actual} == {"psm", "spm"}


@given(st.text("ab \n😀"), st.sampled_from(list(UNIT_PATTERNS)), st.integers(1, 9))
def test_unit_boundaries_are_independent_of_chunk_size(text, unit, chunk_size):
    ends = list(find_unit_ends(text, unit, chunk_size))
    assert [text[a:b] for a, b in zip([0, *ends], ends)] == split_into_units(text, unit)


@pytest.mark.parametrize(
    "markers", [("", "S", "M"), ("<P", "<P>", "M"), ("|P|", "|S|", "|M|")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="markers"):
        InfillingConfig(markers=markers)
