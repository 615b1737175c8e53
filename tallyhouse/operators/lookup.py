"""Skew-aware lookup joins, for inputs where a few hot keys may account for most rows."""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from tallyhouse.functions.bits import bit_mask
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpoint, checkpoint_if_needed

_BYTES_PER_FIELD = 24
_SMALL_PARTITION_COUNT = 16

# Fraction of rows sampled to estimate key frequencies. The estimates only affect partitioning.
_KEY_SAMPLE_FRACTION = 0.01

# A hot key is split into salt buckets of at most a quarter of an average task's rows.
_SALT_BUCKETS_PER_TASK = 4

# Bits set per key within one 64-bit Bloom filter word, and the size of a word once broadcast.
_BITS_PER_KEY = 3
_BYTES_PER_WORD = 32


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread: Sequence[str] = (),
    usage: DataFrame | None = None,
    sparse: bool = False,
    wide: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one or a few rows per join key.

    The table is checkpointed, unless already stored, and its size is measured. If it is within the
    session's broadcast threshold, `rows` is not shuffled. Otherwise hot keys are salted.
    Adaptive query execution does neither reliably: it learns the size only after shuffling
    both sides, and it doesn't split a skewed join with an aggregate beside or above it in the plan.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        spread: columns that distinguish rows with the same key. The salt is their hash, so
            partitioning is deterministic across task retries. Omit if `rows` also has only
            one or a few rows per key.
        usage: a DataFrame with roughly the same key distribution as `rows` that is cheaper to
            scan, such as the source table of `rows`.
        sparse: set if few rows match and `rows` is cheap to scan twice. Only candidate matches
            are then shuffled; see `split_by_bloom_filter`.
        wide: set if `rows` is expensive to sort. A shuffle hash join is then used, provided each
            task's partition of the table is within the broadcast threshold.
    """
    table = checkpoint_if_needed(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    rows, unmatched = split_by_bloom_filter(rows, table, on) if sparse else (rows, None)
    use_shuffle_hash = wide and fits_broadcast(
        table, shares=shuffle_partitions(rows.sparkSession)
    )
    if spread:
        hot_keys = _salt_buckets_per_key(rows if usage is None else usage, on)
        joined = _salted_join(rows, table, on, how, spread, hot_keys, use_shuffle_hash)
    else:
        joined = rows.join(
            table.hint("shuffle_hash") if use_shuffle_hash else table, list(on), how
        )
    if sparse and how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large keyed table to the rows whose keys occur in `batch`.

    The table is scanned, but few non-matching rows are shuffled. Spark can't do that for an outer
    or anti join from the batch to the table, so incremental jobs prefilter the table.
    """
    return lookup(table, batch.select(*on).distinct(), on, "left_semi", sparse=True)


def lookup_packed_id(
    rows: DataFrame,
    table: DataFrame,
    key_col: str,
    id_col: str,
    *,
    spread: Sequence[str],
) -> DataFrame:
    """Run an inner `lookup` on a table that maps bigint `key_col` to positive bigint `id_col`.

    A table too large to broadcast is bit-packed into one row per 64 keys, with one word per id bit.
    With dense keys and small ids this takes about a byte per key, which may fit in a broadcast.
    """
    table = checkpoint_if_needed(table.select(key_col, id_col))
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key_col)
    block = F.shiftright(key_col, 6)
    n_blocks, max_id = table.agg(F.count_distinct(block), F.max(id_col)).first()
    bit_positions = range((max_id or 1).bit_length())
    if n_blocks * (
        _BYTES_PER_FIELD + 8 * len(bit_positions)
    ) >= _get_broadcast_threshold(rows.sparkSession):
        return lookup(rows, table, [key_col], "inner", spread=spread)
    mask = bit_mask(F.col(key_col))
    packed = table.groupBy(block.alias("_block")).agg(
        *(
            F.bit_or(F.getbit(id_col, F.lit(n)) * mask).alias(f"_word{n}")
            for n in bit_positions
        )
    )
    unpacked_id = sum(
        (F.col(f"_word{n}").bitwiseAND(mask) != 0).cast("bigint") * 2**n
        for n in bit_positions
    )
    return (
        rows.join(F.broadcast(packed), block == F.col("_block"))
        .select(key_col, *rows.drop(key_col).columns, unpacked_id.alias(id_col))
        .filter(F.col(id_col) > 0)
    )


def select_hot_key_rows(
    table: DataFrame, usage: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the table's rows for the most frequent keys in `usage`, up to the broadcast threshold.

    Either all or none of a key's rows are returned. Frequencies come from a sample, so this only
    identifies rows worth broadcasting. The remaining keys must still be joined to the full table.
    """
    key_counts = _sample_key_counts(usage, on).toDF("_key", "_uses")
    with_counts = checkpoint(table.select("*", _key_hash(on)).join(key_counts, "_key"))
    # Safe to collect: a sample of n rows has fewer than sqrt(2n) distinct counts.
    bytes_by_count = sorted(
        with_counts.groupBy("_uses").agg(F.sum(_estimate_row_bytes(table))).collect(),
        reverse=True,
    )
    threshold = _get_broadcast_threshold(table.sparkSession)
    cumulative_bytes = accumulate(size for _, size in bytes_by_count)
    cutoff = next(
        (
            n
            for (n, _), total in zip(bytes_by_count, cumulative_bytes)
            if total > threshold
        ),
        0,
    )
    return with_counts.filter(F.col("_uses") > cutoff).select(*table.columns)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling it, into possible matches for `keys` and definite misses.

    The keys are broadcast as a Bloom filter, which stays within the broadcast threshold regardless
    of the key count. More keys only raise the false positive rate. Rows with the same key end up
    in the same output, and each output rescans `rows`.
    """
    n_words = _get_broadcast_threshold(rows.sparkSession) // _BYTES_PER_WORD
    if n_words <= 0 or not _key_types_match(rows, keys, on):
        return rows, rows.limit(0)
    word_idx = F.pmod(F.shiftright("_key", 6 * _BITS_PER_KEY), F.lit(n_words))
    bits = (bit_mask(F.shiftright("_key", 6 * n)) for n in range(_BITS_PER_KEY))
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    keys_by_word = keys.select(_key_hash(on)).groupBy(word_idx.alias("_word"))
    bloom_filter = F.broadcast(
        checkpoint(keys_by_word.agg(F.bit_or(mask).alias("_bits")))
    )
    hashed = rows.select("*", _key_hash(on))
    might_match = (word_idx == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    # Unlike an outer join, semi and anti joins preserve the planner's size estimate for the rows.
    candidates, unmatched = (
        hashed.join(bloom_filter, might_match, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates.drop("_key"), unmatched.drop("_key")


def should_prefilter(rows: DataFrame) -> bool:
    """Return whether avoiding a shuffle of `rows` is worth extra scans, without running a job.

    True if broadcasts are enabled and Spark's size estimate exceeds the broadcast threshold.
    """
    threshold = _get_broadcast_threshold(rows.sparkSession)
    return (
        0 < threshold < rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )


def fits_broadcast(table: DataFrame, shares: int = 1) -> bool:
    """Measure a stored or checkpointed table against `spark.sql.autoBroadcastJoinThreshold`.

    With `shares`, it is each of so many equal parts that must fit.
    """
    max_bytes = _get_broadcast_threshold(table.sparkSession) * shares
    if max_bytes <= 0:
        return False
    min_row_bytes = _BYTES_PER_FIELD * len(table.columns)
    row_sizes = table.select(_estimate_row_bytes(table).alias("n"))
    if shares == 1 and row_sizes.rdd.getNumPartitions() <= _SMALL_PARTITION_COUNT:
        # Coalesce to avoid a shuffle. Reading one row more than could fit is enough to decide.
        row_sizes = row_sizes.coalesce(1).limit(max_bytes // min_row_bytes + 1)
    return (row_sizes.agg(F.sum("n")).first()[0] or 0) <= max_bytes


def _estimate_row_bytes(table: DataFrame) -> Column:
    row_bytes = F.lit(_BYTES_PER_FIELD * len(table.columns)).cast("bigint")
    for field in table.schema:
        if not isinstance(field.dataType, (BooleanType, DateType, NumericType)):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return row_bytes


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _salt_buckets_per_key(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and bucket count of each key that needs more than one salt bucket.

    There can't be more hot keys than total buckets, so the result can always be broadcast.
    """
    total_buckets = _SALT_BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession)
    key_counts = _sample_key_counts(rows, on)
    fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    bucket_counts = key_counts.select(
        "_key", F.ceil(fraction * total_buckets).alias("_slices")
    )
    # The limit never drops rows. It only gives the planner an upper bound on the size.
    return checkpoint(bucket_counts.filter(F.col("_slices") > 1).limit(total_buckets))


def _sample_key_counts(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    return (
        rows.select(_key_hash(on))
        .sample(_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("_key")
        .count()
    )


def _key_hash(on: Sequence[str]) -> Column:
    return F.xxhash64(*on).alias("_key")


def _key_types_match(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> bool:
    return all(dict(rows.dtypes)[key] == dict(table.dtypes)[key] for key in on)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    spread: Sequence[str],
    hot_keys: DataFrame,
    use_shuffle_hash: bool,
) -> DataFrame:
    if not _key_types_match(rows, table, on):
        raise TypeError(
            f"{list(on)} must have the same types on both sides to hash alike"
        )
    n_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_buckets = df.select("*", _key_hash(on)).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return with_buckets.select(*df.columns, salt.alias("_salt"))

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*spread), n_buckets))
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    if use_shuffle_hash:
        replicated_table = replicated_table.hint("shuffle_hash")
    return salted_rows.join(replicated_table, [*on, "_salt"], how).drop("_salt")
