"""Read and write token ids as flat binary files that a training job can memory-map.

The output folder contains one shard per ``doc_id`` range, plus a manifest:

``<shard>.bin``
    The concatenated token ids of the shard's documents, as little-endian unsigned integers:
    16-bit if the vocabulary fits, otherwise 32-bit.
``<shard>.idx``
    Little-endian uint64 offsets into the token ids: one per document, then the total token count.
``<shard>.docs``
    The document ids, as an Arrow IPC stream.
``manifest/``
    JSON Lines with each shard's name, counts, width and ``base`` (the total token count of all
    preceding shards). A document's global offset is its shard's base plus its local offset.

Each task attempt writes to unique file names. The manifest is written last and lists only
successful attempts, so executor loss can leave orphaned files but cannot corrupt the corpus.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from limnoflow.llm.tables import doc_id
from limnoflow.llm.tasks import WorkerSingleton, sanitize_text
from limnoflow.llm.vocabularies import ID_LIST_TYPE, WordCache, WordEncoder
from limnoflow.sources.folders import HadoopFolder
from limnoflow.sources.stores import DirectStore, direct_store

_SHARD_SCHEMA = "position int, shard string, n_documents long, n_tokens long, width int"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, base long"
_DOCS_SCHEMA = pa.schema([("doc_id", pa.int64())])
_WORD_SEPARATOR = " ~"
_WORDS_PER_TEXT = 64
_PROBE_TEXT = "It's 10 o'clock,  New York.\n\nA naïve line \n ends."

Encoder = Callable[[pa.Array], pa.ListArray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenise each document in full, append ``end_id``, and write the ids in ``doc_id`` order.

    Null or empty text is stored as just ``end_id``. Rows are not deduplicated. Null ids sort
    first, and rows with the same id are ordered by text hash. Extra columns are ignored regardless
    of name, and empty input produces an empty manifest.

    Args:
        folder: Output path, as resolved by Spark. It is rejected before any task starts if it
            already contains a manifest or is not accessible to PyArrow.
        tokenizer_file: A JSON file for the tokenizers library. No special tokens are added.
        by_word: Encode each distinct word only once, which is several times faster. Requires a
            tokenizer that uses no context across whitespace. Most incompatible tokenizers are
            detected and rejected.
        specials_as_text: Encode special token strings as plain text. Set this if ``end_id`` is a
            special token; otherwise a document containing that string would appear to end early.

    Returns:
        The manifest.
    """
    spark = docs.sparkSession
    store = _resolve_store(spark, folder)
    if HadoopFolder(spark, folder).has("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"end_id must be a token id, not {end_id}")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    probe = pa.array([_PROBE_TEXT])
    if by_word and _build_encoder(tokenizer, True)(probe) != _build_encoder(
        tokenizer, False
    )(probe):
        raise ValueError(f"{tokenizer_file} cannot be applied word by word")
    width = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4

    def build_worker_encoder() -> Encoder:
        worker_tokenizer = Tokenizer.from_str(tokenizer_json)
        worker_tokenizer.encode_special_tokens = specials_as_text
        return _build_encoder(worker_tokenizer, by_word)

    encoder = WorkerSingleton(spark, build_worker_encoder)
    sort_keys = ["doc_id", xxhash64("text")]
    shards = sorted(
        docs.select(doc_id(), sanitize_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_write_shard, store, encoder, end_id, width), _SHARD_SCHEMA)
        .collect()
    )
    base_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest = spark.createDataFrame(
        [(*s, base) for s, base in zip(shards, base_offsets)], _MANIFEST_SCHEMA
    )
    manifest.write.json(f"{folder}/manifest")
    return manifest


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array column, or binary little-endian uint32 values if ``packed`` is set.
    Files on a mounted file system are memory-mapped; remote stores use range reads.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/manifest")
    output_schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    shards_df = manifest.repartition(max(manifest.count(), 1))
    return shards_df.mapInArrow(
        partial(_read_shards, _resolve_store(spark, folder), packed), output_schema
    )


def _build_encoder(tokenizer: Tokenizer, by_word: bool) -> Encoder:
    # Avoid oversubscribing the CPU: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if by_word:
        return WordCache(partial(_encode_in_bulk, encode)).encode
    return lambda texts: pa.array(
        [encode([text])[0] for text in texts.to_pylist()], ID_LIST_TYPE
    )


def _encode_in_bulk(encode: WordEncoder, words: list[str]) -> list[Sequence[int]]:
    """Encode words in separator-joined batches to amortise the library's per-text overhead.

    Only words that start with whitespace and end in non-whitespace are guaranteed to encode
    identically when joined, so the rest are encoded individually.
    """
    [separator_ids] = encode([_WORD_SEPARATOR])
    batchable = [
        w
        for w in words
        if w[0] in " \n" and not w[-1].isspace() and _WORD_SEPARATOR[-1] not in w
    ]
    starts = range(0, len(batchable), _WORDS_PER_TEXT)
    texts = [
        _WORD_SEPARATOR.join([*batchable[start : start + _WORDS_PER_TEXT], ""])
        for start in starts
    ]
    ids = list(chain.from_iterable(encode(texts)))
    ends = np.flatnonzero(np.isin(ids, separator_ids)).tolist()
    if len(separator_ids) != 1 or len(ends) != len(batchable):
        return encode(words)
    ids_by_word = {
        word: ids[start + 1 : end]
        for word, start, end in zip(batchable, [-1, *ends], ends)
    }
    remaining = [word for word in words if word not in ids_by_word]
    ids_by_word.update(zip(remaining, encode(remaining)))
    return [ids_by_word[word] for word in words]


def _resolve_store(spark: SparkSession, folder: str) -> DirectStore:
    """Resolve ``folder`` as Spark does, so the shards and manifest share one location."""
    if store := direct_store(spark, folder):
        return store
    raise ValueError(
        f"PyArrow cannot reach {folder}; name a mounted folder, a bucket or HDFS"
    )


def _write_shard(
    store: DirectStore,
    encoder: WorkerSingleton[Encoder],
    end_id: int,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = store.files, store.root
    fs.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    shard_name = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
    n_documents = n_tokens = 0
    with (
        fs.open_output_stream(f"{root}/{shard_name}.bin") as tokens_file,
        fs.open_output_stream(f"{root}/{shard_name}.idx") as offsets_file,
        fs.open_output_stream(f"{root}/{shard_name}.docs") as docs_file,
        pa.ipc.new_stream(docs_file, _DOCS_SCHEMA) as docs_writer,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            ids = encoder.get()(batch["text"])
            end_offsets = ids.offsets.to_numpy()[1:]
            flat_ids = np.insert(
                ids.values.to_numpy().astype(f"<u{width}"), end_offsets, end_id
            )
            tokens_file.write(flat_ids)
            offsets_file.write(
                (np.arange(1, len(end_offsets) + 1) + end_offsets + n_tokens).astype(
                    "<u8"
                )
            )
            docs_writer.write_batch(
                pa.record_batch([batch["doc_id"]], schema=_DOCS_SCHEMA)
            )
            n_documents += len(end_offsets)
            n_tokens += len(flat_ids)
    yield pa.record_batch(
        {
            "position": pa.array([partition_id], pa.int32()),
            "shard": [shard_name],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
            "width": pa.array([width], pa.int32()),
        }
    )


def _read_shards(
    store: DirectStore, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = store.files, store.root
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard_path = f"{root}/{entry['shard']}"
        width = entry["width"]
        with (
            fs.open_input_file(f"{shard_path}.bin") as tokens_file,
            fs.open_input_file(f"{shard_path}.idx") as offsets_file,
            fs.open_input_stream(f"{shard_path}.docs") as docs_file,
        ):
            n_read = 0
            for doc_batch in pa.ipc.open_stream(docs_file):
                offsets = _read_uint_range(
                    offsets_file, 8, n_read, n_read + len(doc_batch) + 1
                ).astype(np.int64)
                flat_ids = _read_uint_range(tokens_file, width, offsets[0], offsets[-1])
                n_read += len(doc_batch)
                yield pa.record_batch(
                    {
                        "doc_id": doc_batch["doc_id"],
                        "start": entry["base"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": _build_id_column(
                            flat_ids, (offsets - offsets[0]).astype(np.int32), packed
                        ),
                    }
                )


def _read_uint_range(
    file: pa.NativeFile, width: int, start: int, end: int
) -> np.ndarray:
    """Read unsigned integers at indices ``[start, end)``; zero-copy for memory-mapped files."""
    file.seek(width * start)
    return np.frombuffer(
        file.read_buffer(width * (end - start)), f"<u{width}", end - start
    )


def _build_id_column(
    flat_ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    if not packed:
        return pa.ListArray.from_arrays(offsets, flat_ids.astype(np.int32))
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(flat_ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
