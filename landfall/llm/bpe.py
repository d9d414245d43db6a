"""Byte-level BPE: encode texts to token ids and decode them back.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once. Pieces are
bucketed by length into padded matrices. At each step, every row merges its leftmost lowest-ranked
pair, the rows are compacted, and only the two new pairs are looked up in a hash table.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from landfall.functions.frames import prevent_reevaluation
from landfall.llm.batches import (
    SLICE_BYTES,
    RaggedArray,
    as_list,
    distinct,
    limit_arrow_batch_size,
    map_texts,
    slices,
)
from landfall.llm.chunks import ChunkEncoder
from landfall.llm.relations import unique_column_name

# Pre-tokenization pattern for the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Padded matrix widths. Merge cost is quadratic in the width, so longer pieces use a heap.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)

_NO_RANK = np.iinfo(np.int32).max
_EMPTY_SLOT = -1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class PairRankTable:
    """An open-addressing hash table mapping a pair of token ids to its merge rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> None:
        self._n_bits = (3 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._n_bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(1 << self._n_bits, _NO_RANK, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_free = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank, or ``_NO_RANK`` (the maximum) if the pair is not a token."""
        keys, slots = self._hashed(left.ravel(), right.ravel())
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(probing):
            slots[probing] = self._next(slots[probing])
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != _EMPTY_SLOT)]
        return self._ranks[slots].reshape(left.shape)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * _GOLDEN_RATIO >> (64 - self._n_bits)).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class Vocabulary:
    """A byte-level BPE vocabulary and its pre-tokenization pattern. A token's rank is its id.

    A pattern match must not extend from a word into the following space or punctuation; commonly
    used patterns satisfy this. Special tokens are not supported and are encoded as ordinary text.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._padding = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(self._padding + 1)), pa.large_binary()
        )
        pairs = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._pairs = PairRankTable(*np.array(pairs, np.int32).reshape(-1, 3).T)

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encoder(self) -> ChunkEncoder:
        """Return a caching text encoder for one task to reuse across all its slices."""
        return ChunkEncoder(self._encode_chunks)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to bytes. Out-of-vocabulary ids decode to U+FFFD."""
        token_bytes = RaggedArray.of_bytes(
            self._tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        in_range = (ids.values >= 0) & (ids.values < self._padding)
        decoded = token_bytes.take(np.where(in_range, ids.values, self._padding))
        return decoded.joined(ids.offsets).to_binary()

    def _encode_chunks(self, chunks: pa.Array) -> RaggedArray:
        split = self._pattern.findall
        matches, offsets = [], [0]
        for chunk in as_list(chunks):
            matches += split(chunk.decode("utf-8", "replace"))
            offsets.append(len(matches))
        pieces, indices = distinct(pa.array(matches, pa.large_binary()))
        return self._encode_pieces(pieces).take(indices).joined(np.array(offsets))

    def _encode_pieces(self, pieces: pa.Array) -> RaggedArray:
        """Look up pieces that are already tokens, and apply BPE merges to the rest."""
        piece_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        data = RaggedArray.of_bytes(pieces)
        symbols = RaggedArray(self._byte_ids[data.values], data.offsets)
        buckets = np.where(
            piece_ids >= 0, -1, np.searchsorted(BUCKET_WIDTHS, symbols.lengths)
        )
        ids = [piece_ids[piece_ids >= 0]]
        lengths = [np.ones((piece_ids >= 0).sum(), np.int64)]
        for bucket, width in enumerate(BUCKET_WIDTHS):
            rows = symbols.take(np.flatnonzero(buckets == bucket))
            matrix = np.full((len(rows), width + 1), self._padding, np.int32)
            matrix[np.arange(width + 1) < rows.lengths[:, None]] = rows.values
            merged = self._merge_matrix(matrix)
            ids.append(merged[merged != self._padding])
            lengths.append((merged != self._padding).sum(1))
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            ids.append(self._merge_by_heap(data.row(row).tobytes()))
            lengths.append([len(ids[-1])])
        by_bucket = RaggedArray.of_lengths(np.concatenate(ids), np.concatenate(lengths))
        return by_bucket.take(np.argsort(np.argsort(buckets, kind="stable")))

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to each row. The last column is padding, which never merges."""
        result = np.full_like(ids, self._padding)
        rows = np.arange(len(ids))
        ranks = self._pairs.ranks(ids, np.roll(ids, -1, axis=1))
        while len(rows):
            pos = ranks.argmin(1)
            min_rank = ranks[np.arange(len(rows)), pos]
            active = min_rank != _NO_RANK
            if not active.all():
                result[rows[~active], : ids.shape[1]] = ids[~active]
                rows, ids, ranks, pos, min_rank = (
                    x[active] for x in (rows, ids, ranks, pos, min_rank)
                )
            shift_mask = np.arange(ids.shape[1] - 1) > pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            row_idx = np.arange(len(rows))
            ids[row_idx, pos] = min_rank
            ranks[row_idx, pos] = self._pairs.ranks(min_rank, ids[row_idx, pos + 1])
            ranks[row_idx, pos - 1] = self._pairs.ranks(ids[row_idx, pos - 1], min_rank)
        return result

    def _merge_by_heap(self, piece: bytes) -> np.ndarray:
        """Merge a piece of any length in O(n log n), in the same order as ``_merge_matrix``."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_pair(start: int, middle: int) -> None:
            if start >= 0 and middle < size:
                rank = self._ranks.get(piece[start : ends[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            push_pair(start, start + 1)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start], start)
                push_pair(start, end)
        tokens = (piece[start:end] for start, end in enumerate(ends) if end)
        return np.fromiter(map(self._ranks.get, tokens), np.int32)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` in full, adding ``token_ids`` and the count ``n_tokens``.

    Null or empty text yields no ids. All rows are preserved, including duplicates, and no shuffle
    is needed. Existing columns with either name are replaced.
    """
    encode = vocabulary.encoder()
    ids = map_texts("text", lambda texts: encode(texts).to_lists(), "array<int>")
    encoded = docs.withColumn("token_ids", prevent_reevaluation(ids))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    A null list decodes to empty bytes, and a null or unknown id to U+FFFD.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for rows in slices(lengths, SLICE_BYTES // 4):
                ids = batch[rows].flatten().fill_null(-1).to_numpy()
                yield vocabulary.decode(
                    RaggedArray.of_lengths(ids, lengths[rows])
                ).cast(pa.binary())

    limit_arrow_batch_size()
    return encoded.withColumn("decoded", decode("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents``, using one Python worker per task."""
    encode = vocabulary.encoder()

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        fields = [ids.to_lists(), vocabulary.decode(ids).cast(pa.binary())]
        return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    tmp_col = unique_column_name(docs, "coded")
    result = map_texts("text", round_trip, "ids array<int>, decoded binary")
    ids = col(tmp_col)["ids"]
    decoded = col(tmp_col)["decoded"]
    columns = {
        "token_ids": ids,
        "n_tokens": F.size(ids).cast("long"),
        "decoded": decoded,
    }
    return (
        docs.withColumn(tmp_col, prevent_reevaluation(result))
        .withColumns(columns)
        .drop(tmp_col)
    )


def encoded_length(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in a text, or zero for null."""
    encode = vocabulary.encoder()
    return map_texts(text, lambda texts: pa.array(encode(texts).lengths), "long")
