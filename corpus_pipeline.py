"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last return the filtered documents with their input schema unchanged.

Every stage processes texts of any length without truncation, returns an empty result for empty
input, and accepts extra columns with any name.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import corpus
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality_classifier import drop_low_quality
from tallyhouse.llm.quality_rules import drop_outliers
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tokenizing import tokenizer_file
from tallyhouse.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, very short or repetitive texts, and outliers by language and source.

    A null language or source forms its own group, and the id is ignored. Duplicate rows count once
    in the group statistics and are kept or dropped together. Texts exactly at a threshold are kept.
    """
    return drop_outliers(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no words, or consist mostly of low-quality lines.

    The classifier is trained on the unfiltered corpus, since the rules leave few negative examples.
    Without labels, every text with at least one word is kept. Only the text is scored, so nulls in
    other columns are ignored and duplicate rows are kept or dropped together. Texts that score
    exactly at the threshold are kept.
    """
    return drop_low_quality(corpus.train_quality_model(spark, sf_dir), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster.

    Null and empty texts form one cluster. A null id is kept only if its cluster has no other id.
    Ties on id are broken by a content hash, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence and an offset within it.

    Texts longer than a sequence are split into chunks; a null or empty text yields only the EOS
    token. Null ids and duplicate rows are packed normally, and a null source never conflicts with
    another source. Ties are broken by row values.
    """
    return pack_documents(docs, tokenizer_file(corpus.BYTE_TOKENIZER))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet.

    The result is empty if any stage receives no documents.
    """
    docs = corpus.load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
