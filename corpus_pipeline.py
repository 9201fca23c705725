"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names. Every stage processes texts
of any length without truncation and returns no rows for empty input. Results are materialized to
the shared directory between stages, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from limnoflow.llm.exact_dedup import drop_exact_duplicates
from limnoflow.llm.language_id import filter_by_language, train_language_model
from limnoflow.llm.near_dedup import drop_near_duplicates
from limnoflow.llm.packing import pack_sequences, token_counts
from limnoflow.llm.shingles import SimilarityConfig
from limnoflow.llm.suffix_dedup import remove_duplicate_spans
from limnoflow.llm.tables import read_table, tune_for_long_texts
from limnoflow.llm.vocabularies import resolve_vocabulary_path
from limnoflow.sources.folders import materialize_step

log = logging.getLogger(__name__)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half of their text in languages labeled in the corpus.

    Null texts and texts with no letters are dropped. A document's own label may be missing or
    wrong. If the corpus has no labels to train on, all texts containing a letter are kept and a
    warning is logged. Duplicate rows are kept or dropped together. Empty input returns no rows.
    """
    model = train_language_model(tune_for_long_texts(docs))
    if model.languages:
        return filter_by_language(docs, model, min_share=0.5)
    log.warning(
        "no document has both a language and a text, so none is dropped for its language"
    )
    return docs.where(col("text").rlike(r"\p{L}"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the smallest id.

    Null text is treated as an empty string. Empty input returns no rows.
    """
    return drop_exact_duplicates(tune_for_long_texts(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep each cluster's smallest id.

    Rows with a null id, null text or no words are never clustered and are kept. Rows with the same
    id and text are deduplicated to one. Empty input returns no rows.
    """
    return drop_near_duplicates(
        tune_for_long_texts(docs), SimilarityConfig(words=5, percent=80)
    )


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte span, and drop documents left empty.

    Texts that were already null or empty pass through unchanged. Empty input returns no rows.
    """
    size_column = "n_chars" if "n_chars" in docs.columns else None
    return remove_duplicate_spans(
        tune_for_long_texts(docs), length=100, size_column=size_column
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens and its EOS token into sequences of 512 to 8,192 tokens.

    A null or empty text contributes only its EOS token. Duplicate rows and rows with a null id are
    packed like any other. Empty input returns no rows.
    """
    return pack_sequences(
        token_counts(
            tune_for_long_texts(docs), resolve_vocabulary_path("byte_bpe_50k.tiktoken")
        )
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return each retained chunk's placement."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs
