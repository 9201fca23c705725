"""Queries that run the text operators with production settings, given a session and a data directory.

The directory contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``,
``source``), ``labels`` (``doc_id``, ``quality``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from limnoflow.llm import quality_ranker
from limnoflow.llm.bpe import BytePairCodec
from limnoflow.llm.exact_dedup import find_exact_duplicates
from limnoflow.llm.fertility import apply_quality_rules, measure_fertility
from limnoflow.llm.fill_in_middle import fill_in_middle, restore_text
from limnoflow.llm.html_extraction import extract_main_text
from limnoflow.llm.language_id import identify_languages, train_language_model
from limnoflow.llm.near_dedup import find_near_duplicates
from limnoflow.llm.packing import pack_sequences, token_counts
from limnoflow.llm.shingles import SimilarityConfig
from limnoflow.llm.source_divergence import compute_source_divergence
from limnoflow.llm.suffix_dedup import find_duplicate_spans
from limnoflow.llm.tables import read_table, save
from limnoflow.llm.tasks import batch_udf, text_bytes
from limnoflow.llm.token_counts import count_tokens
from limnoflow.llm.token_files import read_token_files, write_token_files
from limnoflow.llm.vocabularies import resolve_vocabulary_path
from limnoflow.sources.folders import TempFolder, materialize_step, get_shared_root

TEXT_OWNERS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY text)
"""

WORD_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
windows AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM numbered),
repeated AS (
    SELECT doc_id, i FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT i + k) AS n FROM repeated, range(5) AS steps(k) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
uses AS (SELECT doc, lang, source, unnest(terms) AS term FROM split),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
counted AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM split) JOIN kept USING (lang)
    LEFT JOIN uses USING (lang, source, term) GROUP BY ALL),
rated AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER own AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 1)
            // (sum(n) OVER (PARTITION BY lang) + count(*) OVER own) AS q
    FROM counted WINDOW own AS (PARTITION BY lang, source)),
padded AS (
    SELECT lang, source, term, p FROM rated UNION SELECT lang, source, '', 1 FROM split),
found AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item,
        sum((a.p - b.p) * (a.p - b.p) // b.p)::BIGINT AS value
    FROM padded a JOIN padded b USING (lang, term) WHERE a.source != b.source GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT
    FROM rated WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""

INFILLING_DIGESTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
        sha256(concat('1:', doc_id)) AS digest,
        [('0x' || substr(digest, 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        '<P>' || substr(body, 1, a) AS prefix, '<S>' || substr(body, b + 1) AS suffix,
        '<M>' || substr(body, a + 1, b - a) AS middle,
        CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars,
    if(form = 'plain', NULL, b - a) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
                     WHEN 'spm' THEN suffix || prefix || middle ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
"""


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from all training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language mix, training on non-holdout documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 tokens and return their placements."""
    ranks_file = resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return pack_sequences(
        token_counts(read_table(spark, data_dir, "documents"), ranks_file)
    )


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a ranker trained on preference pairs from the non-holdout labels.

    The threshold is the corpus-wide score quantile that best matches those labels.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    labels = labels.where(~held_out() & col("quality").isin(0, 1)).distinct()
    preferences = quality_ranker.build_preference_pairs(labels, "quality")
    scores = save(
        quality_ranker.score_documents(
            docs, quality_ranker.fit_ranker(docs, preferences)
        )
    )
    rejection_rate = quality_ranker.fit_rejection_rate(
        scores.join(labels, "doc_id", "left"), "quality"
    )
    threshold = quality_ranker.compute_score_threshold(scores, rejection_rate)
    predictions = quality_ranker.classify_documents(scores, threshold, pass_mark=0.7)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "merit"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as flat token files and return each document's offset, length and checksum.

    If ``output_dir`` is not set, the files are temporary and are deleted when the application exits.
    """
    if output_dir is None:
        temp_dir = TempFolder(spark, get_shared_root(spark), "tokens")
        temp_dir.touch("_scratch")
        temp_dir.remove_at_exit()
        output_dir = temp_dir.path
    docs = read_table(spark, data_dir, "documents")
    tokenizer_file = resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(docs, output_dir, tokenizer_file, end_id=1, by_word=True)
    stored_tokens = read_token_files(spark, output_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all but the first occurrence of each 100-byte span."""
    docs = read_table(spark, data_dir, "documents")
    output_columns = [
        "doc.doc_id",
        length(text_bytes("doc.text")).cast("long").alias("n_bytes"),
        (col("n_bytes") - length("left")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("left", 256).alias("kept_sha256"),
    ]
    return materialize_step(
        spark, lambda: find_duplicate_spans(docs, length=100).select(output_columns)
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    similarity = SimilarityConfig(words=4, percent=80)
    return materialize_step(
        spark, lambda: find_near_duplicates(docs, similarity).drop("text_hash")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the newest (largest id) one with the same text, ignoring ASCII case."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, keep="largest", fold_case=True).drop("text_hash")


def fertility_rules(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word counts, token metrics and whether it passes the quality rules."""
    model_file = resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    ranks_file = resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    results = apply_quality_rules(
        measure_fertility(
            read_table(spark, data_dir, "documents"), model_file, ranks_file
        )
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *count_columns, "base_failed", "kept"]
    return results.select(
        *leading_columns,
        *(name for name in results.columns if name not in leading_columns),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    codec = BytePairCodec(
        spark, resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    decoder = codec.decoder

    def compute_digests(ids: pa.Array) -> dict:
        return {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(ids.to_numpy().astype("<u4")).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                decoder.get().decode(ids).encode()
            ).hexdigest(),
        }

    digest_udf = batch_udf(
        lambda batch: pa.array([compute_digests(ids.values) for ids in batch]),
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", digest_udf(codec.encode()).alias("sums")).select(
        "doc_id", "sums.*"
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_file = resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    return count_tokens(docs, tokenizer_file, limit=2048, by_word=True)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language, and its 200 most distinctive terms."""
    docs = read_table(spark, data_dir, "documents")
    return materialize_step(
        spark, lambda: compute_source_divergence(docs, min_documents=3, top_terms=200)
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to 90% of documents; return digests of the output and restored text."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"))
    output = col("output")
    digest_inputs = {
        "output_sha256": output,
        "restored_sha256": restore_text(output, col("form")),
    }
    return examples.withColumns(
        {name: sha2(text, 256) for name, text in digest_inputs.items()}
    ).drop("output")
