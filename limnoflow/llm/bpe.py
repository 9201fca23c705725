"""Byte-level BPE encoding with a lazily determinised transducer, and streaming decoding.

Splitting a BPE encoding at a token boundary yields the encodings of the two parts. So regardless of
the remaining input, the bytes read so far encode as some prefix followed by an incomplete token.
Each possible start offset of that token is one state of a nondeterministic transducer. Tokens
common to all of those states are emitted, and the remaining bytes identify the deterministic
state. The maximum number of pending bytes depends only on the vocabulary (Berglund and
van der Merwe 2023), so a pre-token of any length is encoded in linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from limnoflow.llm.tasks import WorkerSingleton, batch_udf, flatten_bytes, sanitize_text
from limnoflow.llm.vocabularies import WordCache, read_ranks, expand_split_pattern

_NO_MERGE_RANK = 1 << 62
_IDS_PER_CHUNK = 1 << 16
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class Transducer:
    """Single-pass BPE encoder that builds and caches states and transitions on demand.

    The cache is cleared once it holds ``max_transitions`` transitions, which bounds memory usage
    without affecting the output.
    """

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = 400_000) -> None:
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._token_prefixes = {
            token[: i + 1] for token in ranks for i in range(len(token))
        }
        self._split = re.compile(expand_split_pattern()).findall
        self._moves: list[dict[bytes, tuple[bytes, tuple[int, ...]]]] = [
            {} for _ in range(256)
        ]
        self._n_transitions = 0
        self._endings: dict[bytes, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """Encode text as token IDs. A pre-token found in the vocabulary is emitted as one token."""
        ids, transitions = [], self._moves
        for match in self._split(text):
            piece = match.encode()
            if (rank := self._ranks.get(piece)) is not None:
                ids.append(rank)
                continue
            state = b""
            for byte in piece:
                state, emitted = transitions[byte].get(state) or self.transition(
                    state, byte
                )
                ids += emitted
            ids += self.ending(state)
        return ids

    def transition(self, state: bytes, byte: int) -> tuple[bytes, tuple[int, ...]]:
        """Compute and cache the next state and the emitted tokens for ``state`` and ``byte``."""
        if self._n_transitions >= self._max_transitions:
            for cache in (*self._moves, self._endings):
                cache.clear()
            self._n_transitions = 0
        pending = state + bytes([byte])
        starts = [i for i in range(len(pending)) if pending[i:] in self._token_prefixes]
        common_ids = (
            commonprefix([self.ending(pending[:i]) for i in starts])
            if starts[0]
            else ()
        )
        n_consumed = starts[0] if common_ids else 0
        while (emitted := self.ending(pending[:n_consumed])) != common_ids:
            n_consumed -= 1
        result = self._moves[byte][state] = pending[n_consumed:], emitted
        self._n_transitions += 1
        return result

    def ending(self, state: bytes) -> tuple[int, ...]:
        """Return the token IDs to emit if the input ends in ``state``."""
        if (ids := self._endings.get(state)) is None:
            ids = self._endings[state] = self._merge(state)
        return ids

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [
            get_rank(data[i : i + 2], _NO_MERGE_RANK) for i in range(len(data) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE_RANK:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE_RANK)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE_RANK)
        return tuple(map(get_rank, parts))


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers an incomplete character until its last byte arrives.

    The state is the number of continuation bytes still expected. Any non-continuation byte resets
    it, so only the last three bytes of a chunk need to be scanned.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by ``chunk``, replacing malformed bytes with U+FFFD."""
        data = self._held + chunk
        n_missing = n_pending = 0
        for byte in data[-3:]:
            if 0x80 <= byte < 0xC0:
                n_missing, n_pending = (
                    (n_missing - 1, n_pending + 1) if n_missing > 1 else (0, 0)
                )
            elif 0xC2 <= byte < 0xF5:
                n_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
                n_pending = 1
            else:
                n_missing = n_pending = 0
        complete, self._held = (
            data[: len(data) - n_pending],
            data[len(data) - n_pending :],
        )
        return complete.decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD if the input ended mid-character."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")


class TokenDecoder:
    """Decodes token IDs to text. Null and unknown IDs decode to U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = pa.scalar(max(id_to_token) + 1, pa.uint64())
        table = [
            id_to_token.get(rank, _REPLACEMENT_BYTES)
            for rank in range(max(id_to_token) + 2)
        ]
        self._tokens = pa.array(table, pa.large_binary())

    def stream(self, chunks: Iterable[Sequence[int] | pa.Array]) -> Iterator[str]:
        """Yield the decoded text for each chunk of IDs, then flush any buffered bytes."""
        utf8_decoder = Utf8StreamDecoder()
        for ids in chunks:
            unsigned = pc.cast(ids, pa.uint64(), safe=False)
            data, _ = flatten_bytes(
                self._tokens.take(pc.min_element_wise(unsigned, self._unknown))
            )
            yield utf8_decoder.feed(data.tobytes())
        yield utf8_decoder.close()

    def decode(self, ids: pa.Array) -> str:
        """Decode a complete sequence of token IDs."""
        starts = range(0, len(ids), _IDS_PER_CHUNK)
        return "".join(
            self.stream(ids.slice(start, _IDS_PER_CHUNK) for start in starts)
        )


class BytePairCodec:
    """Column functions for BPE encoding and decoding with the ranks in a ``.tiktoken`` file.

    Both work row by row without a shuffle, so duplicate rows give identical results and other
    columns have no effect. Texts are never truncated, and there are no special tokens.
    """

    def __init__(self, spark: SparkSession, ranks_file: str) -> None:
        ranks = read_ranks(ranks_file)
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{ranks_file} does not have a token for every byte")

        def build_encoder() -> WordCache:
            transducer = Transducer(ranks)
            return WordCache(lambda words: list(map(transducer.encode, words)), 500_000)

        self.encoder = WorkerSingleton(spark, build_encoder)
        self.decoder = WorkerSingleton(spark, lambda: TokenDecoder(ranks))

    def encode(self, column: str = "text") -> Column:
        """Encode a text column as ``array<int>``. Null or empty text gives an empty array."""
        encoder = self.encoder
        encode_udf = batch_udf(lambda texts: encoder.get().encode(texts), "array<int>")
        return encode_udf(sanitize_text(column))

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token ID arrays to text. A null array gives null."""
        decoder = self.decoder

        def decode_batch(batch: pa.ListArray) -> pa.Array:
            texts = [
                decoder.get().decode(row.values) if row.is_valid else None
                for row in batch
            ]
            return pa.array(texts, pa.string())

        return batch_udf(decode_batch, "string")(ids)
