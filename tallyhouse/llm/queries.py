"""Queries that run each operator on a corpus directory and return easily validated results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import corpus, sharding, token_files
from tallyhouse.llm.arrays import null_to_empty
from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.hamming_search import nearest_codes, sign_code
from tallyhouse.llm.language_model import fit_language_model, score_texts
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality_classifier import MIN_SCORE, quality_score
from tallyhouse.llm.quality_rules import evaluate_documents
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.tokenizing import tokenizer_file
from tallyhouse.sources.scratch import new_scratch_path

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUERY_EVERY = 50
NEIGHBOURS = 10
END_ID = 0


def rendezvous_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write documents to 40 shards; return each one's location and its shard if there were 41."""
    output_path = out_dir or new_scratch_path(spark, "shards")
    sharding.write_shards(
        corpus.load_documents(spark, data_dir), "doc_id", SHARDS, output_path
    )
    text = null_to_empty("text")
    return sharding.read_shards(spark, output_path).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.assign_shard("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(corpus.load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 50th embedding by Hamming distance on sign bits."""
    codes = corpus.load_embeddings(spark, data_dir).select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return nearest_codes(
        codes, codes.filter(F.col("id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def addressable_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_path = out_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = tokenizer_file(corpus.BYTE_TOKENIZER)
    token_files.write_token_files(
        corpus.load_documents(spark, data_dir), output_path, tokenizer_path, END_ID
    )
    return token_files.read_documents(spark, output_path).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer_file(corpus.WORD_TOKENIZER))
    docs = corpus.load_documents(spark, data_dir)
    round_tripped = docs.select("doc_id", codec.round_trip("text").alias("bpe"))
    return round_tripped.select(
        "doc_id",
        F.size("bpe.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("bpe.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )


def license_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices in each document, with their coverage and positions."""
    return scan_licenses(corpus.load_documents(spark, data_dir))


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on 6/7 of them and a unigram baseline."""
    docs = corpus.load_documents(spark, data_dir)
    held_out = corpus.in_fold(2, 7)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(model, docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "n_bytes", "bits_per_byte"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, each with no duplicate source or text."""
    return pack_documents(
        corpus.load_documents(spark, data_dir), tokenizer_file(corpus.BYTE_TOKENIZER)
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and flag outliers by language and source."""
    return evaluate_documents(corpus.load_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a quality classifier trained on at most 80% of the labels."""
    score = quality_score(corpus.train_quality_model(spark, data_dir), "text")
    scored = corpus.load_documents(spark, data_dir).select(
        "doc_id", corpus.label_is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
