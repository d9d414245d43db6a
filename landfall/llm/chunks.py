"""Encode texts word by word with a cache, so each task tokenizes a distinct word only once.

Text is split before a space that follows a visible character, and before trailing punctuation that
follows a letter. This does not affect the output as long as no token extends from a word into the
following space or punctuation. Text is not split where the bytes are ambiguous.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.batches import RaggedArray, distinct

# Per-task cache limits, at about 50 bytes per entry. Uncached chunks are encoded once per slice.
MAX_KNOWN_CHUNKS = 800_000
MAX_CACHED_CHUNK_BYTES = 32

_TRAILING_PUNCTUATION = b".,;:!?#$%&*"

# Flags per byte value. Bit 0 allows a split before a following space, and bit 1 before following
# punctuation. Bit 2 marks a space, and bit 3 marks trailing punctuation.
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[0x21:0x7F] |= 1
_BYTE_CLASSES[list(string.ascii_letters.encode())] |= 2
_BYTE_CLASSES[0x20] |= 4
_BYTE_CLASSES[list(_TRAILING_PUNCTUATION)] |= 8


class ChunkEncoder:
    """Encodes full texts to token ids using a chunk-level encoding function and a cache."""

    def __init__(self, encode: Callable[[pa.Array], RaggedArray]) -> None:
        self._encode = encode
        self._known = pa.array([], pa.large_binary())
        self._known_ids = RaggedArray.of_lengths(np.empty(0, np.int32), [])

    def __call__(self, texts: pa.Array) -> RaggedArray:
        data = RaggedArray.of_bytes(texts)
        boundaries = _find_chunk_boundaries(data)
        chunks, indices = distinct(RaggedArray(data.values, boundaries).to_binary())
        return (
            self._ids_of(chunks)
            .take(indices)
            .joined(np.searchsorted(boundaries, data.offsets))
        )

    def _ids_of(self, chunks: pa.Array) -> RaggedArray:
        chunk_idx = pc.index_in(self._known, chunks)
        rows = np.full(len(chunks), -1)
        rows[chunk_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            chunk_idx.is_valid()
        ).to_numpy()
        is_new = rows < 0
        is_short = RaggedArray.of_bytes(chunks).lengths <= MAX_CACHED_CHUNK_BYTES
        to_cache = np.flatnonzero(is_new & is_short)
        oversized = np.flatnonzero(is_new & ~is_short)
        cache_misses = np.concatenate([to_cache, oversized])
        n_cached = len(self._known)
        rows[cache_misses] = n_cached + np.arange(len(cache_misses))
        id_table = self._known_ids.followed_by(self._encode(chunks.take(cache_misses)))

        to_cache = to_cache[: MAX_KNOWN_CHUNKS - n_cached]
        self._known = pa.concat_arrays([self._known, chunks.take(to_cache)])
        self._known_ids = id_table.head(len(self._known))
        return id_table.take(rows)


def _find_chunk_boundaries(texts: RaggedArray) -> np.ndarray:
    data = texts.values
    byte_classes = _BYTE_CLASSES[texts.values]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[:-1] & (byte_classes[1:] >> 2)
    # Two-byte characters from U+00C0 up are never whitespace, so split before a following space.
    is_boundary[2:-1] |= (data[2:] == 0x20) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
