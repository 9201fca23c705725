"""Exact deduplication using Patricia tries.

Each task pre-aggregates its texts in a trie, so a group of duplicates of any size is shuffled as a
single row. When the trie exceeds its memory limit, its largest subtree is spilled to the shuffle.
The shuffle partitions texts by length and content hash, and a second trie merges the partial
aggregates. Hashes only route a text to its partition; texts are always compared in full.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    decode,
    encode,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    substring,
    translate,
    when,
)

from limnoflow.llm.tables import (
    doc_id,
    with_join_hint,
    filter_kept_docs,
    save,
    text_hash,
)
from limnoflow.llm.tasks import map_rows, text_bytes

# Key layout: 8-byte content hash, 4-byte length, then the text.
_HEADER_BYTES = 12
_NODE_BYTES = 400

TrieEntry = tuple[bytes, int | None, int]


class _TrieNode:
    __slots__ = ("label", "children", "owner", "count")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, _TrieNode] = {}
        self.owner: int | None = None
        self.count = 0


class PatriciaTrie:
    """A compressed radix trie whose terminal nodes store each key's minimum ID and count."""

    def __init__(self) -> None:
        self._root = _TrieNode(b"")
        self._subtree_bytes: Counter[int] = Counter()
        self.n_bytes = 0

    def insert(self, key: bytes, owner_id: int | None, count: int = 1) -> None:
        """Add ``count`` occurrences of a non-empty key."""
        node, offset = self._root, 0
        while offset < len(key):
            child = node.children.get(key[offset])
            if child is None:
                child = node.children[key[offset]] = self._new_node(key, key[offset:])
            elif not key.startswith(child.label, offset):
                child = node.children[key[offset]] = self._split(child, key, offset)
            node, offset = child, offset + len(child.label)
        if node.owner is None or (owner_id is not None and owner_id < node.owner):
            node.owner = owner_id
        node.count += count

    def spill(self, target_bytes: int = 0) -> Iterator[TrieEntry]:
        """Evict subtrees, largest first, until at most ``target_bytes`` remain, yielding entries."""
        while self.n_bytes > target_bytes:
            [(byte, _)] = self._subtree_bytes.most_common(1)
            self.n_bytes -= self._subtree_bytes.pop(byte)
            stack = [(b"", self._root.children.pop(byte))]
            while stack:
                prefix, node = stack.pop()
                key = prefix + node.label
                if node.count:
                    yield key, node.owner, node.count
                stack.extend((key, child) for child in node.children.values())

    def _new_node(self, key: bytes, label: bytes) -> _TrieNode:
        self._subtree_bytes[key[0]] += _NODE_BYTES + len(label)
        self.n_bytes += _NODE_BYTES + len(label)
        return _TrieNode(label)

    def _split(self, child: _TrieNode, key: bytes, offset: int) -> _TrieNode:
        """Insert a parent above ``child`` where its label diverges from ``key[offset:]``."""
        suffix = memoryview(key)[offset:]
        prefix_len = next(
            (i for i, (a, b) in enumerate(zip(child.label, suffix)) if a != b),
            len(suffix),
        )
        parent = self._new_node(key, child.label[:prefix_len])
        child.label = child.label[prefix_len:]
        parent.children[child.label[0]] = child
        return parent


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fold_case: bool = False,
    trie_bytes: int = 64 << 20,
) -> DataFrame:
    """Map each row to the canonical document among those with identical text.

    Null text is treated as empty, and texts of any length are compared in full. Duplicate rows are
    each counted and get the same result. A row with a null ID is also counted, but is canonical
    only if no row with an ID has the same text. Extra columns are ignored regardless of their
    names, and empty input gives an empty result.

    Args:
        keep: Which ``doc_id`` to keep from each group of duplicates.
        fold_case: Whether to lowercase ASCII letters before comparing.
        trie_bytes: The size in bytes above which a task's trie spills.

    Returns:
        A DataFrame with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the
        text after any case folding) and ``text_hash``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    # Bitwise NOT reverses the ID order and cannot overflow.
    apply_id_order = bitwise_not if keep == "largest" else lambda column: column
    normalise = bytes.lower if fold_case else bytes
    partition_key = substring("key", 1, _HEADER_BYTES)

    texts = docs.select(text_bytes(), apply_id_order(doc_id()))
    pre_aggregate = partial(_aggregate_partition, normalise, trie_bytes)
    shuffled = map_rows(
        texts, pre_aggregate, "key binary, owner long, count long"
    ).repartition(partition_key)
    groups = map_rows(
        shuffled.sortWithinPartitions(partition_key),
        partial(_merge, trie_bytes),
        "text_sha256 string, owner long, group_size long",
    )
    duplicate_groups = save(groups.where(col("group_size") > 1))

    digest = sha2(_lower_ascii(text_bytes()) if fold_case else text_bytes(), 256)
    keep_id = coalesce(apply_id_order(col("owner")), "doc_id")
    return (
        docs.select(doc_id(), text_hash(), digest.alias("text_sha256"))
        .join(with_join_hint(duplicate_groups), "text_sha256", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            col("doc_id").eqNullSafe(keep_id).alias("kept"),
            "text_sha256",
            "text_hash",
        )
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per distinct text, with all its columns. See :func:`find_exact_duplicates`."""
    return filter_kept_docs(docs, find_exact_duplicates(docs, **options))


def _lower_ascii(data: Column) -> Column:
    """Lowercase ASCII letters in a binary column, via Latin-1 so that every byte is valid."""
    text = decode(data, "ISO-8859-1")
    is_ascii = octet_length(text) == length(data)
    translated = encode(translate(text, ascii_uppercase, ascii_lowercase), "ISO-8859-1")
    return when(is_ascii, lower(data.cast("string")).cast("binary")).otherwise(
        translated
    )


def _aggregate_partition(
    normalise, trie_bytes: int, rows: Iterator[tuple]
) -> Iterator[TrieEntry]:
    trie = PatriciaTrie()
    for text, owner_id in rows:
        text = normalise(text)
        trie.insert(
            xxhash.xxh3_64_digest(text) + len(text).to_bytes(4) + text, owner_id
        )
        yield from trie.spill(trie_bytes)
    yield from trie.spill()


def _merge(trie_bytes: int, entries: Iterator[TrieEntry]) -> Iterator[tuple]:
    """Merge partial aggregates sorted by header. Flushing is safe only when the header changes."""
    trie, header = PatriciaTrie(), b""

    def flush() -> Iterator[tuple]:
        for key, owner_id, count in trie.spill():
            yield hashlib.sha256(key[_HEADER_BYTES:]).hexdigest(), owner_id, count

    for key, owner_id, count in entries:
        if trie.n_bytes > trie_bytes and not key.startswith(header):
            yield from flush()
        header = key[:_HEADER_BYTES]
        trie.insert(key, owner_id, count)
    yield from flush()
