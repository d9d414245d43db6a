"""Utilities for processing a task's Arrow batches with NumPy in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from landfall.llm.expressions import text_or_empty

# A task uses a few dozen bytes of working memory per byte in a slice.
SLICE_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that exceeds its limit, so leave headroom to avoid a fifth slice.
_BATCH_BYTES = 4 * SLICE_BYTES - SLICE_BYTES // 8


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Build rows of bytes from an Arrow string array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Select rows by index in the given order. Indices may repeat."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(starts - offsets[:-1], lengths)
        value_indices += np.arange(offsets[-1])
        return RaggedArray(self.values[value_indices], offsets)

    def head(self, n_rows: int) -> RaggedArray:
        """Return the first ``n_rows`` rows."""
        return RaggedArray(
            self.values[: self.offsets[n_rows]], self.offsets[: n_rows + 1]
        )

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        """Return a new array with the rows of ``other`` appended."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def joined(self, row_offsets: np.ndarray) -> RaggedArray:
        """Concatenate the rows between each pair of consecutive offsets into a single row."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def distinct(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and the indices into them."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def as_list(strings: pa.Array) -> list:
    """Convert Arrow strings to a Python list, many times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. Oversized rows get a slice each."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def limit_arrow_batch_size() -> None:
    """Lower the session's maximum Arrow batch size in bytes, unless it is already configured.

    With the default, both the JVM and the Python worker hold several copies of 64 MB of text.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_texts(
    text_col: Column | str, map_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``map_fn`` to slices of whole texts as UTF-8 bytes, treating nulls as empty."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices(RaggedArray.of_bytes(texts).lengths):
                yield map_fn(texts[row_slice])

    limit_arrow_batch_size()
    return arrow_udf(map_batches, return_type)(text_or_empty(text_col).cast("binary"))


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Tokenize on ASCII whitespace, returning the vocabulary and each text as indices into it."""
    text_bytes = RaggedArray.of_bytes(texts)
    is_word_byte = (text_bytes.values != 0x20) & (
        (text_bytes.values < 0x09) | (text_bytes.values > 0x0D)
    )
    is_word_start = np.ones(len(is_word_byte) + 1, bool)
    is_word_start[1:] = ~is_word_byte
    is_word_start[text_bytes.offsets] = True
    is_word_start = is_word_start[:-1] & is_word_byte
    word_bytes = text_bytes.values[is_word_byte]
    words = RaggedArray(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    vocabulary, indices = distinct(words.to_binary())
    return vocabulary, RaggedArray(
        indices, np.searchsorted(np.flatnonzero(is_word_start), text_bytes.offsets)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[dict[str, np.ndarray]]:
    """Regroup batches sorted by ``key`` so that all rows with the same key are in one batch."""
    carryover: dict[str, np.ndarray] = {}
    for batch in filter(len, batches):
        columns = {name: batch[name].to_numpy() for name in batch.schema.names}
        if carryover:
            columns = {
                name: np.concatenate([carryover[name], columns[name]])
                for name in columns
            }
        last_group_start = np.searchsorted(columns[key], columns[key][-1])
        carryover = {
            name: values[last_group_start:] for name, values in columns.items()
        }
        if last_group_start:
            yield {name: values[:last_group_start] for name, values in columns.items()}
    if carryover:
        yield carryover
