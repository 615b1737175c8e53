"""Store a corpus as binary files of token ids, with random access to individual tokens.

A folder contains `tokens/*.dac` and a Parquet `manifest` listing each file and its start offset.
Only files in the manifest are read: every task attempt writes unique file names, and Spark commits
the manifest rows of only one attempt, so a lost executor can't corrupt the output.

A file consists of the 8-byte `MAGIC` followed by arrays, each prefixed with its 64-bit size in
bytes and padded to a multiple of eight bytes. All numbers are little-endian. The arrays are:

    doc ids (int64), the ids' null mask (bytes), the documents' token offsets (int64),
    the width of each level (bytes), and for each level its chunks, marks and ranks.

See `addressable_codes` for the levels.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import addressable_codes as codes
from tallyhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    null_to_empty,
    find_run_offsets,
    slice_by_size,
    text_slices,
)
from tallyhouse.llm.ordering import sort_with_salt
from tallyhouse.llm.tokenizing import SLICE_BYTES, library_encoder, read_tokenizer_json
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import running_totals
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import materialize

MAGIC = b"TOKDAC01"

_MANIFEST_SCHEMA = (
    "task int, part int, file string, n_docs bigint, n_tokens bigint, n_bytes bigint"
)
_TOKENS_PER_READ = 1 << 17
_TOKENS_PER_SPAN = 1 << 22


class TokenFile(NamedTuple):
    """The contents of a single token file."""

    doc_ids: pa.Array
    bounds: np.ndarray
    levels: list[codes.Level]

    @classmethod
    def open(cls, uri: str) -> "TokenFile":
        """Memory-map a local file or fetch a remote one, without decoding any tokens."""
        fs, path = FileSystem.from_uri(uri)
        is_local = isinstance(fs, LocalFileSystem)
        with pa.memory_map(path) if is_local else fs.open_input_file(path) as source:
            content = np.frombuffer(source.read_buffer(), np.uint8)
        if content[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        ids, null_mask, offsets, widths, *level_arrays = _deserialize_arrays(
            content[len(MAGIC) :]
        )
        levels = [
            codes.Level(width, chunks, marks.view("<u8"), ranks.view("<i8"))
            for width, chunks, marks, ranks in zip(
                widths.tolist(),
                level_arrays[0::3],
                level_arrays[1::3],
                level_arrays[2::3],
                strict=True,
            )
        ]
        return cls(
            pa.array(ids.view("<i8"), mask=null_mask.view(bool)),
            offsets.view("<i8"),
            levels,
        )

    def write(self, uri: str) -> int:
        """Write the file and return its size in bytes."""
        arrays = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.bounds.astype("<i8"),
            np.array([level.width for level in self.levels], np.uint8),
        ]
        for level in self.levels:
            arrays += [level.chunks, level.marks, level.ranks.astype("<i8")]
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(path) as sink:
            sink.write(MAGIC)
            for array in arrays:
                sink.write(array.nbytes.to_bytes(8, "little"))
                sink.write(array.tobytes() + bytes(-array.nbytes % 8))
            return sink.tell()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_token_id: int,
    tokens_per_file: int = 1 << 22,
) -> None:
    """Tokenize each text, append `end_token_id`, and write the token ids in `doc_id` order.

    A null or empty text produces only the end token. Null ids sort first. Rows with the same id are
    all written, ordered by text hash. Other columns are ignored, and an empty input produces an
    empty manifest. Files roll over at `tokens_per_file` tokens, but never within a document.
    The folder must be accessible to both Spark and Arrow, and must not already contain a manifest.
    """
    target = Folder(docs.sparkSession, folder)
    if "manifest" in target.list():
        raise FileExistsError(f"{folder} holds token files already")
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    base_uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = _encode(batches, tokenizer_json, end_token_id)
        for file_index, token_file in enumerate(
            _batch_into_files(encoded, tokens_per_file)
        ):
            file_name = f"{partition_id:05}-{file_index:04}-{uuid.uuid4().hex}.dac"
            n_bytes = token_file.write(f"{base_uri}/tokens/{file_name}")
            yield pa.record_batch(
                {
                    "task": pa.array([partition_id], pa.int32()),
                    "part": pa.array([file_index], pa.int32()),
                    "file": [file_name],
                    "n_docs": [len(token_file.doc_ids)],
                    "n_tokens": token_file.bounds[-1:],
                    "n_bytes": [n_bytes],
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), null_to_empty("text")).toDF(
        "doc_id", "text"
    )
    ordered = sort_with_salt(texts, "doc_id", F.xxhash64("text"))
    written_files = materialize(ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    start = F.col("running_n_tokens") - F.col("n_tokens")
    manifest = running_totals(written_files, ["task", "part"], ["n_tokens"]).select(
        "file", start.alias("start"), "n_docs", "n_tokens", "n_bytes"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `doc_id`, its `start` in the corpus, and its `ids` as little-endian uint32."""
    base_uri = Folder(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            doc_ids, doc_offsets, levels = TokenFile.open(
                f"{base_uri}/tokens/{entry['file']}"
            )
            for doc_slice in slice_by_size(np.diff(doc_offsets), _TOKENS_PER_READ):
                offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
                ids = to_binary_array(
                    codes.decode_range(levels, offsets[0], offsets[-1]),
                    4 * (offsets - offsets[0]),
                )
                columns = [
                    doc_ids[doc_slice],
                    entry["start"] + offsets[:-1],
                    ids.cast(pa.binary()),
                ]
                yield pa.record_batch(columns, names=["doc_id", "start", "ids"])

    files = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    repartitioned = files.repartitionByRange(shuffle_partitions(spark), "start")
    return repartitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )


def read_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the `token_id` at each corpus `position`, decoding only the requested tokens.

    Null and out-of-range positions are dropped, and duplicate positions each produce a row.
    Positions are sorted into balanced range partitions first; otherwise, scattered positions would
    make every task open every file.
    """
    spark = positions.sparkSession
    base_uri = Folder(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_file = None
        for batch in batches:
            file_starts = batch["start"].to_numpy()
            token_positions = batch["position"].to_numpy()
            ids = np.empty(len(batch), np.int64)
            run_offsets = find_run_offsets(file_starts)
            for start, stop in zip(run_offsets, run_offsets[1:]):
                if current_file != batch["file"][start].as_py():
                    current_file = batch["file"][start].as_py()
                    levels = TokenFile.open(f"{base_uri}/tokens/{current_file}").levels
                ids[start:stop] = codes.decode_at(
                    levels, token_positions[start:stop] - file_starts[start]
                )
            yield pa.record_batch(
                [token_positions, ids], names=["position", "token_id"]
            )

    last_position = F.col("start") + F.col("n_tokens") - 1
    spans = F.sequence(
        F.floor(F.col("start") / _TOKENS_PER_SPAN),
        F.floor(last_position / _TOKENS_PER_SPAN),
    )
    files = spark.read.parquet(f"{folder}/manifest").withColumn(
        "span", F.explode(spans)
    )
    position = F.col("position").cast("bigint")
    requested = positions.select(
        position, F.floor(position / _TOKENS_PER_SPAN).alias("span")
    )
    joined = lookup(requested, files, ["span"], "inner", spread=["position"])
    in_range = joined.filter(position.between(F.col("start"), last_position))
    ordered = sort_with_salt(in_range.select("position", "file", "start"), "position")
    return ordered.mapInArrow(read_partition, "position bigint, token_id bigint")


class _Encoded(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def _encode(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_token_id: int
) -> Iterator[_Encoded]:
    encode = None
    for batch in batches:
        encode = encode or library_encoder(tokenizer_json)
        for row_slice in text_slices(batch["text"], SLICE_BYTES):
            encoded = encode(batch["text"][row_slice])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().view(np.uint32), offsets[1:], end_token_id
            )
            yield _Encoded(batch["doc_id"][row_slice], np.diff(offsets) + 1, ids)


def _batch_into_files(
    encoded: Iterator[_Encoded], tokens_per_file: int
) -> Iterator[TokenFile]:
    """Buffer whole documents, yielding a file whenever the buffer reaches `tokens_per_file`."""
    buffer, remaining_capacity = [], tokens_per_file
    for doc_ids, lengths, ids in encoded:
        while len(ids):
            offsets = lengths_to_offsets(lengths)
            n_docs = min(np.searchsorted(offsets, remaining_capacity), len(lengths))
            n_tokens = offsets[n_docs]
            buffer.append(_Encoded(doc_ids[:n_docs], lengths[:n_docs], ids[:n_tokens]))
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            ids = ids[n_tokens:]
            remaining_capacity -= n_tokens
            if remaining_capacity <= 0:
                yield _build_token_file(buffer)
                buffer, remaining_capacity = [], tokens_per_file
    if buffer:
        yield _build_token_file(buffer)


def _build_token_file(parts: list[_Encoded]) -> TokenFile:
    doc_ids, lengths, ids = zip(*parts)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    return TokenFile(
        pa.concat_arrays(doc_ids), offsets, codes.encode(np.concatenate(ids))
    )


def _deserialize_arrays(content: np.ndarray) -> Iterator[np.ndarray]:
    while len(content):
        size = int.from_bytes(content[:8].tobytes(), "little")
        if 8 + size > len(content):
            raise ValueError("The token file is cut short")
        yield content[8 : 8 + size]
        content = content[8 + size + -size % 8 :]
