"""Small synthetic corpora and helpers for testing the text operators."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken

from limnoflow.llm.vocabularies import SPLIT_PATTERN

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ran", "sol", "vi", "na"],
    "bb": ["sch", "ü", "berg", "eit", "zw", "ö", "pf", "ung"],
    "cc": ["ра", "но", "ст", "ви", "жа", "ли", "ко", "ть"],
}

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "anchor component_id count data digest doc end ends found group_size ids keep_id kept key "
    "lang_pred left m merit n n_tokens one other owner piece rows s score script shard shares "
    "size start starts text_hash text_sha256 total variant"
).split()


def words(seed, count, lang="aa"):
    """Generate ``count`` random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def make_prose(seed, count=80, lang="aa"):
    return " ".join(words(seed, count, lang))


def make_documents_df(spark, rows, num_partitions=3):
    """Build a DataFrame of ``(doc_id, text[, lang])`` rows plus ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, None)[:3] for row in rows]
    df = spark.createDataFrame(padded_rows, "doc_id long, text string, lang string")
    extra_cols = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return df.coalesce(num_partitions).selectExpr("*", *extra_cols)


def write_corpus(data_dir, rows, labels=()):
    """Write document rows and ``(doc_id, quality)`` labels as Parquet and return the directory."""
    Path(data_dir).mkdir(exist_ok=True)
    text_columns = dict.fromkeys(["text", "lang", *CONFLICTING_COLUMNS], pa.string())
    tables = {
        "documents": (rows, text_columns),
        "labels": (labels, {"quality": pa.int32()}),
    }
    for name, (values, columns) in tables.items():
        schema = pa.schema({"doc_id": pa.int64(), **columns})
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in values], schema
        )
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_reference_sql(query, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create("documents")
        return pa.table(connection.sql(query))


def make_tiktoken_encoder(ranks):
    """Build a reference tiktoken encoder from the given merge ranks."""
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def with_doc_ids(texts):
    return list(enumerate(texts))


def to_sorted_tuples(rows):
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t \r\x0b\x0c",
    "x",
    "It's  10 o'clock,\n\n  we've   <|endoftext|> DONE!!!  ",
    "naïve café\u00a0crème \u2003wide\u3000gap \u0085next \x1cfile e\u0301 \u0301x ΟΔΟΣ İ",
    "日本語のテキスト 😀👍🏽 \ufffd \x00 end\r\n",
    "a" * 3000,
    "-" * 700 + " " * 300 + "\n" * 50 + "=",
    make_prose(0, 30_000),
]
