"""Assign records to weighted shards using rendezvous hashing.

Each (key, shard) pair is hashed to a score, and the key goes to the highest-scoring shard
(Thaler and Ravishankar, 1998; weights as in Schindelhauer and Schomaker, 2005). A score doesn't
depend on the other shards, so adding a shard or increasing its weight only moves records into that
shard, and removing a shard only moves its own records.
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.expressions import let
from tallyhouse.llm.ordering import sort_with_salt
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import running_totals
from tallyhouse.sources.filesystem import Folder

Shards = int | Mapping[int, float]
"""A count of equally weighted shards, numbered from 0, or a mapping from shard id to weight."""

_FRACTION_BITS = 52


def assign_shard(key: Column | str, shards: Shards) -> Column:
    """Return each key's shard id. A shard's expected key count is proportional to its weight.

    Keys are hashed as strings, so 7 maps to the same shard in any integer type. Null is a valid
    key. Ties go to the highest shard id.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    active_shards = sorted(filter(weights.get, weights), reverse=True)
    shard_ids = F.expr(f"array({', '.join(f'{shard:d}' for shard in active_shards)})")
    shard_weights = F.expr(
        f"array({', '.join(f'{float(weights[shard])}D' for shard in active_shards)})"
    )

    def compute_scores(key_hash: Column) -> Column:
        def score_shard(shard: Column, weight: Column) -> Column:
            bits = F.shiftrightunsigned(
                F.xxhash64(key_hash, shard), 64 - _FRACTION_BITS
            )
            return F.log((bits + 0.5) * 2.0**-_FRACTION_BITS) / weight

        return F.zip_with(shard_ids, shard_weights, score_shard)

    def select_shard(key_hash: Column, scores: Column) -> Column:
        return F.element_at(
            shard_ids, F.array_position(scores, F.array_max(scores)).cast("int")
        )

    return let(lambda: _key_hash(key), compute_scores, select_shard)


def moved_records(
    records: DataFrame, key: str, old_shards: Shards, new_shards: Shards
) -> DataFrame:
    """Return the records that resharding would move, with their `old_shard` and `new_shard`."""
    shard_cols = {
        "old_shard": assign_shard(key, old_shards),
        "new_shard": assign_shard(key, new_shards),
    }
    return records.withColumns(shard_cols).filter(
        F.col("old_shard") != F.col("new_shard")
    )


def write_shards(records: DataFrame, key: str, shards: Shards, folder: str) -> None:
    """Write all records to `<folder>/records/shard=N`, with a manifest of the files.

    Each shard is sorted by key hash, which gives a deterministic pseudorandom order. The sort uses
    balanced range partitions, so neither a large shard nor a hot key lands in a single task.

    Each record is nested in the struct `record` to avoid column name collisions. Null keys and
    duplicate rows are kept; records with the same key are ordered by content hash. An empty input
    produces an empty manifest. The write fails if the folder already contains shards.
    """
    spark = records.sparkSession
    sharded = records.select(
        F.struct("*").alias("record"),
        assign_shard(key, shards).alias("shard"),
        _key_hash(key).alias("key_hash"),
        F.xxhash64(F.struct("*").cast("string")).alias("content_hash"),
    )
    ordered = sort_with_salt(sharded, "shard", "key_hash", "content_hash").select(
        "record", "shard"
    )
    ordered.write.partitionBy("shard").parquet(f"{folder}/records")
    Folder(spark, folder).create_text("schema.json", ordered.schema.json())

    files = (
        _read_stored_records(spark, folder)
        .groupBy("shard", "file")
        .agg(F.count("*").alias("n"))
    )
    # Spark file names contain the writing task's partition id, then a per-task file counter.
    sort_keys = [
        F.regexp_extract("file", pattern, 1).cast("int")
        for pattern in (r"-(\d+)", r"\.c(\d+)")
    ]
    manifest = running_totals(files, sort_keys, ["n"], within=["shard"]).select(
        "shard", "file", (F.col("running_n") - F.col("n")).alias("first_slot"), "n"
    )
    manifest.hint("rebalance").write.parquet(f"{folder}/manifest")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records with their `shard` and `slot`, the zero-based position within the shard.

    These two columns overwrite any existing columns with the same names.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    stored = _read_stored_records(spark, folder)
    joined = lookup(stored, manifest, ["shard", "file"], "inner", spread=["row"])
    record = F.col("record").withField("shard", F.col("shard"))
    record = record.withField("slot", F.col("first_slot") + F.col("row"))
    return joined.select(record.alias("record")).select("record.*")


def _read_stored_records(spark: SparkSession, folder: str) -> DataFrame:
    schema = StructType.fromJson(
        json.loads(Folder(spark, folder).read_text("schema.json"))
    )
    stored = spark.read.schema(schema).parquet(f"{folder}/records")
    return stored.select(
        "*",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def _key_hash(key: Column | str) -> Column:
    return F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
