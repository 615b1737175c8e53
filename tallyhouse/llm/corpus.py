"""Loaders for the tables in a corpus folder, and the holdout split excluded from training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.chain_crf import ChainCrf
from tallyhouse.llm.quality_classifier import fit_quality_model

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

_SMALL_TABLE_BYTES_PER_CORE = 4 << 20


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and any additional columns.

    A small table may be a single row group, which would be processed by a single task. Small tables
    are cheap to shuffle, so they are repartitioned across all cores.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    n_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if n_bytes < cores * _SMALL_TABLE_BYTES_PER_CORE
        else docs
    )


def load_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `quality` labels (0 or 1), which cover a subset of the documents."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def load_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether CRC-32(`doc_id` as a string) % `n_folds` equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def label_is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out for testing."""
    return in_fold(0, 5)


def train_quality_model(spark: SparkSession, folder: str) -> ChainCrf:
    """Fit the quality classifier on the corpus labels, excluding the holdout set."""
    train_labels = load_labels(spark, folder).filter(~label_is_held_out())
    return fit_quality_model(load_documents(spark, folder), train_labels)
