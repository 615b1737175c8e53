"""Distributed lookup of a corpus's words or byte sequences in tables too large to broadcast.

A join would shuffle one row per occurrence. Instead, texts are grouped into blocks. Each block
sends one request per table shard for the distinct keys it needs, and the responses are then
co-partitioned with the block. A hot key therefore costs at most one lookup per block. Keys,
responses and texts are shuffled as compressed packets.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    find_run_offsets,
    text_slices,
)
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import new_scratch_path

KeyExtractor = Callable[[pa.Array], Sequence[pa.ListArray]]
"""Extracts each text's lookup keys, returning one list array per table."""

LookupFunction = Callable[[pa.Array], np.ndarray]
"""Returns a value for every key, including keys missing from the table."""

_PACKET_SCHEMA = "topic int, shard int, block bigint, content binary"
_TEXTS_TOPIC = -1
_STORED_ROWS_BLOCK = -1
_SLICE_BYTES = 4 << 20

# A prime stride spreads the blocks from one task across different partitions.
_STRIDE = 7919


class TaskLimits(NamedTuple):
    """Limits on how much data a task holds in memory at once. They don't affect results."""

    block_bytes: int = 48 << 20
    block_keys: int = 3_000_000
    shard_keys: int = 500_000

    def shards(self, spark: SparkSession, n_keys: int) -> int:
        """Return the number of shards for a table with `n_keys` keys."""
        return max(
            spark.sparkContext.defaultParallelism, math.ceil(n_keys / self.shard_keys)
        )


class LookupTable(NamedTuple):
    """A DataFrame with a `key` column, plus its sharding and per-shard lookup logic."""

    rows: DataFrame
    n_shards: int
    hash_keys: Callable[[pa.Array], np.ndarray]
    """Keys with the same hash are assigned to the same shard."""
    prepare: Callable[[pa.Table | None], LookupFunction]
    """Builds the lookup function from a shard's rows. Receives None for an empty shard."""


class _Packet(NamedTuple):
    topic: int
    """The lookup table index, or `_TEXTS_TOPIC` for document rows."""
    shard: int
    block: int
    """The ID of the requesting block, or `_STORED_ROWS_BLOCK` for lookup table rows."""
    content: pa.Table


class Block(NamedTuple):
    """A group of rows, plus one table per key type of each distinct `key` and its count `n`."""

    slices: list[pa.RecordBatch]
    counts: list[pa.Table]


def iter_blocks(
    batches: Iterator[pa.RecordBatch], extract_keys: KeyExtractor, limits: TaskLimits
) -> Iterator[Block]:
    """Buffer rows with a `text` column, yielding a block when the byte or key limit is reached."""
    slices, counts, n_bytes, n_keys = [], [], 0, 0
    for batch in batches:
        for rows in text_slices(batch["text"], min(_SLICE_BYTES, limits.block_bytes)):
            slices.append(batch[rows])
            counts.append(
                [
                    keys.values.value_counts()
                    for keys in extract_keys(batch["text"][rows])
                ]
            )
            n_bytes += slices[-1].nbytes
            n_keys += sum(map(len, counts[-1]))
            if n_bytes >= limits.block_bytes or n_keys >= limits.block_keys:
                yield Block(slices, [*map(_merge_key_counts, zip(*counts))])
                slices, counts, n_bytes, n_keys = [], [], 0, 0
    if slices:
        yield Block(slices, [*map(_merge_key_counts, zip(*counts))])


def map_with_lookups(
    docs_df: DataFrame,
    extract_keys: KeyExtractor,
    tables: Sequence[LookupTable],
    transform: Callable[[pa.Table, list[pa.ListArray]], pa.Table],
    schema: StructType,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Apply `transform` to each batch of rows and the values looked up for it in each table.

    `docs_df` must have a non-null `text` column. Block IDs depend on the task that creates them, so
    blocks are materialized with their requests to keep a retry from mismatching their responses.
    """
    spark = docs_df.sparkSession
    sharding = [(table.hash_keys, table.n_shards) for table in tables]
    lookup_factories = [table.prepare for table in tables]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, (slices, counts) in enumerate(
            iter_blocks(batches, extract_keys, limits)
        ):
            block_id = TaskContext.get().partitionId() << 32 | block_index
            for rows in slices:
                yield _serialize_packet(
                    _Packet(_TEXTS_TOPIC, 0, block_id, pa.table(rows))
                )
            for topic, keys in enumerate(counts):
                yield from _partition_by_shard(
                    keys.select(["key"]), topic, block_id, *sharding[topic]
                )

    def shard_table(
        batches: Iterator[pa.RecordBatch], topic: int
    ) -> Iterator[pa.RecordBatch]:
        for group in _batch_by_size(batches, len, limits.shard_keys):
            yield from _partition_by_shard(
                pa.Table.from_batches(group),
                topic,
                _STORED_ROWS_BLOCK,
                *sharding[topic],
            )

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (topic, _), packets in groupby(
            _deserialize_packets(batches), lambda packet: packet[:2]
        ):
            yield from map(
                _serialize_packet,
                _lookup_in_shard(packets, lookup_factories[topic], limits),
            )

    def transform_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, packets in groupby(
            _deserialize_packets(batches), lambda packet: packet.block
        ):
            responses = {}
            for topic, group in groupby(packets, lambda packet: packet.topic):
                payloads = (packet.content for packet in group)
                if topic != _TEXTS_TOPIC:
                    responses[topic] = pa.concat_tables(payloads).combine_chunks()
                    continue
                for rows in payloads:
                    keys_by_table = enumerate(
                        extract_keys(rows["text"].combine_chunks())
                    )
                    values = [
                        _values_for_keys(keys, responses[i])
                        for i, keys in keys_by_table
                    ]
                    yield from transform(rows, values).to_batches()

    scratch_path = new_scratch_path(spark, "blocks")
    # Packets are large and already compressed, so the writer buffers only a few at a time.
    writer = docs_df.mapInArrow(build_requests, _PACKET_SCHEMA).write.option(
        "parquet.block.size", 8 << 20
    )
    writer.option("parquet.page.size.row.check.min", 1).parquet(
        scratch_path, compression="none"
    )
    staged_df = spark.read.schema(_PACKET_SCHEMA).parquet(scratch_path)
    is_text = F.col("topic") == _TEXTS_TOPIC
    n_partitions = shuffle_partitions(spark)

    table_dfs = (
        t.rows.mapInArrow(partial(shard_table, topic=i), _PACKET_SCHEMA)
        for i, t in enumerate(tables)
    )
    shards_df = reduce(DataFrame.union, table_dfs, staged_df.filter(~is_text))
    shards_df = shards_df.repartitionById(
        n_partitions, F.col("shard") * len(tables) + F.col("topic")
    )
    shards_df = shards_df.sortWithinPartitions("topic", "shard", "block")
    responses_df = shards_df.mapInArrow(serve_requests, _PACKET_SCHEMA)
    # Blocks are few and large, so hash partitioning would cause skew.
    partition_id = F.pmod(
        F.shiftright("block", 32) + F.col("block") % 2**32 * _STRIDE,
        F.lit(n_partitions),
    )
    blocks_df = responses_df.union(staged_df.filter(is_text)).repartitionById(
        n_partitions, partition_id.cast("int")
    )
    return blocks_df.sortWithinPartitions("block", F.desc("topic")).mapInArrow(
        transform_blocks, schema
    )


def _merge_key_counts(counts: Sequence[pa.StructArray]) -> pa.Table:
    encoded_keys = pa.concat_arrays(
        [part.field("values") for part in counts]
    ).dictionary_encode()
    partial_counts = np.concatenate(
        [part.field("counts").to_numpy() for part in counts]
    )
    totals = np.bincount(encoded_keys.indices.to_numpy(), partial_counts).astype(
        np.int64
    )
    return pa.table({"key": encoded_keys.dictionary, "n": totals})


def _partition_by_shard(
    rows: pa.Table, topic: int, block_id: int, hash_keys: Callable, n_shards: int
) -> Iterator[pa.RecordBatch]:
    shard_ids = (hash_keys(rows["key"].combine_chunks()) % n_shards).astype(np.int32)
    order = np.argsort(shard_ids, kind="stable")
    offsets = find_run_offsets(shard_ids[order])
    for start, stop in zip(offsets, offsets[1:]):
        yield _serialize_packet(
            _Packet(
                topic, shard_ids[order[start]], block_id, rows.take(order[start:stop])
            )
        )


def _lookup_in_shard(
    packets: Iterator[_Packet],
    make_lookup: Callable[[pa.Table | None], LookupFunction],
    limits: TaskLimits,
) -> Iterator[_Packet]:
    """Load a shard's table rows, which must come first, then serve its requests in batches."""
    lookup = None
    for is_table_data, group in groupby(
        packets, lambda packet: packet.block == _STORED_ROWS_BLOCK
    ):
        if is_table_data:
            lookup = make_lookup(pa.concat_tables(packet.content for packet in group))
            continue
        lookup = lookup or make_lookup(None)
        for requests in _batch_by_size(
            group, lambda packet: len(packet.content), 2 * limits.shard_keys
        ):
            keys = pa.concat_tables(packet.content for packet in requests)[
                "key"
            ].combine_chunks()
            encoded_keys = keys.dictionary_encode()
            values = lookup(encoded_keys.dictionary)[encoded_keys.indices.to_numpy()]
            offsets = lengths_to_offsets([len(packet.content) for packet in requests])
            for packet, results in zip(requests, np.split(values, offsets[1:-1])):
                yield packet._replace(
                    content=packet.content.append_column("value", [results])
                )


def _values_for_keys(keys: pa.ListArray, responses: pa.Table) -> pa.ListArray:
    indices = pc.index_in(keys.values, responses["key"])
    return to_list_array(responses["value"].chunk(0).take(indices), keys.offsets)


def _batch_by_size(items: Iterator, get_size: Callable, limit: int) -> Iterator[list]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += get_size(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _serialize_packet(packet: _Packet) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, packet.content.schema, options=options) as stream:
        stream.write_table(packet.content.combine_chunks())
    values = [*packet[:3], sink.getvalue().to_pybytes()]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    return pa.record_batch(
        [pa.array([v], t) for v, t in zip(values, types)], names=_Packet._fields
    )


def _deserialize_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[_Packet]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for *header, payload in zip(*batch.columns):
            rows = pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
            yield _Packet(*(field.as_py() for field in header), rows)
