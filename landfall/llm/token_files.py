"""Flat binary files of token ids, bit-packed to the minimum width the vocabulary requires.

A dataset is a directory containing ``shards``, the data files in ascending ``doc_id`` order, and
``blocks``, a Parquet index of each block's file, offset and id range. The index is written last, so
its presence marks the dataset as complete. Each file is a sequence of little-endian blocks:

====================  =========================================================================
header                magic, bits per id, block rank, document count, token count (``_HEADER``)
directory             per document: ``doc_id``, a not-null flag, and token count
ids                   id ``i`` at bit offset ``i * bits``, least significant bit first
trailer               seven zero bytes and a line feed, so any id can be read as one 64-bit word
====================  =========================================================================

Files are written by Spark's built-in writer and committer, so any storage Spark supports works, and
a lost executor leaves no partial files. That writer also adds the ``.txt`` suffix. A training job
can memory-map the files and use ``TokenBlock`` directly.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    substring,
    xxhash64,
)
from tokenizers import Tokenizer

from landfall.llm.batches import (
    RaggedArray,
    as_list,
    limit_arrow_batch_size,
    lengths_to_offsets,
    slices,
)
from landfall.llm.chunks import ChunkEncoder
from landfall.llm.expressions import text_or_empty
from landfall.llm.relations import add_running_totals, materialize_join_side
from landfall.storage.filesystem import escape_glob
from landfall.storage.scratch import materialize

TEXT_BYTES_PER_TASK = 80 << 20
BLOCKS_PER_FILE = 12

# The tokenizers library needs working memory on the order of 100 times the input of each call.
_BYTES_PER_CALL = 16 << 10

_MAGIC = b"TOK1"
_HEADER = "<4sIqqq"
_HEADER_BYTES = struct.calcsize(_HEADER)
_DIRECTORY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_TRAILER = b"\0" * 7 + b"\n"
_BLOCK_INDEX_SCHEMA = (
    "file string, offset long, n_bytes long, rank long, first_doc_id long, last_doc_id long, "
    "n_docs long, n_tokens long"
)


def pack_token_ids(ids: np.ndarray, n_bits: int) -> bytes:
    """Bit-pack token ids using ``n_bits`` per id."""
    id_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    bits = np.unpackbits(id_bytes, axis=1, count=n_bits, bitorder="little")
    return np.packbits(bits.ravel(), bitorder="little").tobytes()


class TokenBlock:
    """A view of the block at a byte offset in a file's content. Token ids are unpacked lazily."""

    def __init__(self, content: bytes | memoryview, offset: int = 0) -> None:
        header = struct.unpack_from(_HEADER, content, offset)
        magic, self.n_bits, self.rank, n_docs, self.n_tokens = header
        if magic != _MAGIC:
            raise ValueError(f"no block of token ids starts at byte {offset}")
        self.directory = np.frombuffer(
            content, _DIRECTORY_DTYPE, n_docs, offset + _HEADER_BYTES
        )
        metadata_size = _HEADER_BYTES + self.directory.nbytes
        packed_size = -(-self.n_tokens * self.n_bits // 8)
        self.n_bytes = metadata_size + packed_size + len(_TRAILER)
        self._words = np.ndarray(
            packed_size, "<u8", content, offset + metadata_size, strides=1
        )

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Unpack the block's token ids in the range ``[start, end)``."""
        bit_offsets = (
            np.arange(start, self.n_tokens if end is None else end) * self.n_bits
        )
        words = self._words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
        return (words & ((1 << self.n_bits) - 1)).astype("<u4")

    def doc_ids(self) -> pa.Array:
        """Return the block's document ids in order."""
        return pa.array(self.directory["doc_id"].copy(), mask=~self.directory["has_id"])


@dataclass(frozen=True)
class TokenFiles:
    """A stored dataset of token ids."""

    spark: SparkSession
    path: str

    def blocks(self) -> DataFrame:
        """Read the block index: ``file``, byte ``offset``, documents and global token ``start``."""
        return self.spark.read.parquet(escape_glob(f"{self.path}/blocks"))

    def read(self, as_bytes: bool = False) -> DataFrame:
        """Read all documents: ``doc_id``, global token ``start``, ``n_tokens`` and ``token_ids``.

        With ``as_bytes``, ``token_ids`` is one binary value of little-endian uint32 ids.
        """
        return self._unpacked(self.blocks(), as_bytes)

    def fetch(self, doc_ids: Sequence[int], as_bytes: bool = False) -> DataFrame:
        """Like ``read``, but look up a few documents by id, opening only their files and blocks."""
        requested_ids = lit(list(doc_ids)).cast("array<long>")
        first = col("first_doc_id")
        last = col("last_doc_id")
        blocks = self.blocks().filter(
            exists(requested_ids, lambda doc_id: doc_id.between(first, last))
        )
        file_names = [row.file for row in blocks.select("file").distinct().collect()]
        return self._unpacked(blocks, as_bytes, file_names).filter(
            col("doc_id").isin(list(doc_ids))
        )

    def contents(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Return ``file`` and ``content`` for all shards, or only those in ``file_names``."""
        files = self.spark.read.format("binaryFile").load(
            escape_glob(f"{self.path}/shards")
        )
        file_name = col("_metadata.file_name")
        files = (
            files
            if file_names is None
            else files.filter(file_name.isin(list(file_names)))
        )
        return files.select(file_name.alias("file"), "content")

    def _unpacked(
        self, blocks: DataFrame, as_bytes: bool, file_names: Sequence[str] | None = None
    ) -> DataFrame:
        location = F.struct("offset", "n_bytes", "start")
        locations = blocks.groupBy("file").agg(collect_list(location).alias("places"))
        files = self.contents(file_names).join(
            materialize_join_side(locations, "block-offsets"), "file"
        )
        block_bytes = substring("content", col("offset") + 1, col("n_bytes")).alias(
            "block"
        )
        packed_blocks = files.select("content", inline("places")).select(
            "start", block_bytes
        )
        ids_type = "binary" if as_bytes else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
        limit_arrow_batch_size()
        return packed_blocks.mapInArrow(partial(_read_documents, as_bytes), schema)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    by_word: bool = True,
    text_bytes_per_task: int = TEXT_BYTES_PER_TASK,
) -> TokenFiles:
    """Encode each ``text`` in full with a ``tokenizers`` file, append ``end_id``, and write it.

    ``path`` must not exist yet. A null or empty text encodes to just ``end_id``. Rows with a null
    ``doc_id`` come first, and rows with duplicate ids are all written, ordered by text hash. Other
    columns are ignored, and empty input produces an empty dataset.

    With ``by_word``, a task encodes each distinct word once (see ``ChunkEncoder``). Disable it
    for a tokenizer whose tokens span words, or that marks the start of a text.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    if not 0 <= end_id < 1 << 31:
        raise ValueError("end_id must be a token id")
    n_bits = max(
        1, end_id, *Tokenizer.from_str(definition).get_vocab().values()
    ).bit_length()
    spark = docs.sparkSession
    text = text_or_empty("text").cast("binary")
    rows = docs.select(col("doc_id").cast("long"), text.alias("text"))
    n_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = max(
        n_bytes // text_bytes_per_task + 1, spark.sparkContext.defaultParallelism
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_rows = rows.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    limit_arrow_batch_size()
    blocks = sorted_rows.withColumn("rank", monotonically_increasing_id()).mapInArrow(
        partial(_write_blocks, definition, by_word, end_id, n_bits), "block binary"
    )
    # The text writer copies each value's bytes verbatim and appends the trailer's line feed.
    writer = blocks.select(col("block").cast("string")).write
    writer.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(
        f"{path}/shards", "none", "\n"
    )

    files = TokenFiles(spark, path)
    block_index = materialize(
        files.contents().mapInArrow(_list_blocks, _BLOCK_INDEX_SCHEMA), "token-blocks"
    )
    partition_id = shiftright("rank", 33)
    running_totals = add_running_totals(
        block_index, col("rank"), partition_id, ["n_tokens"]
    )
    start = col("n_tokens_before").alias("start")
    running_totals.select(*block_index.columns, start).write.parquet(f"{path}/blocks")
    return files


def _encode_each(tokenizer: Tokenizer, strings: pa.Array) -> RaggedArray:
    """Return each string's token ids, batching strings as words of one pretokenized sequence."""
    ids, lengths = [], []
    for row_slice in slices(RaggedArray.of_bytes(strings).lengths, _BYTES_PER_CALL):
        words = [
            string.decode("utf-8", "replace") for string in as_list(strings[row_slice])
        ]
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        lengths += np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        ).tolist()
    return RaggedArray.of_lengths(np.array(ids, np.int32), lengths)


def _write_blocks(
    definition: str,
    by_word: bool,
    end_id: int,
    n_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(_encode_each, tokenizer)
    encode = ChunkEncoder(encode) if by_word else encode
    for batch in batches:
        for row_slice in slices(RaggedArray.of_bytes(batch["text"]).lengths):
            doc_ids, texts, ranks = batch[row_slice].columns
            encoded = encode(texts)
            ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
            directory = np.empty(len(texts), _DIRECTORY_DTYPE)
            directory["doc_id"] = doc_ids.fill_null(0).to_numpy()
            directory["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
            directory["n_tokens"] = encoded.lengths + 1
            header = struct.pack(
                _HEADER, _MAGIC, n_bits, ranks[0].as_py(), len(texts), len(ids)
            )
            block = b"".join(
                [
                    header,
                    directory.tobytes(),
                    pack_token_ids(ids, n_bits),
                    _TRAILER[:-1],
                ]
            )
            yield pa.record_batch({"block": pa.array([block], pa.binary())})


def _list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_name, file_bytes in chain.from_iterable(
        zip(*batch.columns) for batch in batches
    ):
        content = memoryview(file_bytes.as_buffer())
        offset = 0
        while offset < len(content):
            block = TokenBlock(content, offset)
            doc_ids = block.doc_ids().drop_null().to_pylist() or [None]
            metadata = {
                "offset": offset,
                "n_bytes": block.n_bytes,
                "rank": block.rank,
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "n_docs": len(block.directory),
                "n_tokens": block.n_tokens,
            }
            columns = {
                key: pa.array([value], pa.int64()) for key, value in metadata.items()
            }
            yield pa.record_batch({"file": pa.array([file_name.as_py()]), **columns})
            offset += block.n_bytes


def _read_documents(
    as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for start, block_bytes in chain.from_iterable(
        zip(*batch.columns) for batch in batches
    ):
        block = TokenBlock(memoryview(block_bytes.as_buffer()))
        ids = block.ids()
        offsets = lengths_to_offsets(block.directory["n_tokens"])
        if as_bytes:
            token_ids = (
                RaggedArray(ids.view(np.uint8), 4 * offsets)
                .to_binary()
                .cast(pa.binary())
            )
        else:
            token_ids = RaggedArray(ids.astype(np.int32), offsets).to_lists()
        columns = [
            block.doc_ids(),
            start.as_py() + offsets[:-1],
            np.diff(offsets),
            token_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])
