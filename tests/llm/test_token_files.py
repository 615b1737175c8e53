"""Tests for directly addressable codes (DACs) and DAC-encoded token files."""

import json
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import addressable_codes as codes
from tallyhouse.llm import queries
from tallyhouse.llm.corpus import BYTE_TOKENIZER
from tallyhouse.llm.token_files import (
    TokenFile,
    read_documents,
    read_tokens,
    write_token_files,
)
from tallyhouse.llm.tokenizing import (
    library_encoder,
    read_tokenizer_json,
    tokenizer_file,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_document_rows,
    prose,
    read_rows,
)

END_TOKEN_ID = 2**32 - 1


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def written(spark, ids_of, tmp_path_factory) -> tuple[str, list[int]]:
    output_dir = str(tmp_path_factory.mktemp("tokens") / "100% a corpus")
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 40 * seed) for seed in range(20))]
    docs_df = make_documents_df(spark, make_document_rows(texts))
    write_token_files(
        docs_df,
        output_dir,
        tokenizer_file(BYTE_TOKENIZER),
        END_TOKEN_ID,
        tokens_per_file=1000,
    )
    return output_dir, [
        token for text in texts for token in [*ids_of(text), END_TOKEN_ID]
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([0, 1, 7, 64, 511, 512, 513, 3000]),
    st.integers(1, 32),
    st.integers(0, 99),
)
def test_random_access_and_range_decoding_round_trip(size, bits, seed):
    rng = np.random.default_rng(seed)
    values = (rng.integers(0, 2**bits, size) >> rng.integers(0, bits, size)).astype(
        np.uint32
    )
    levels = codes.encode(values)
    positions = rng.permutation(size)
    assert np.array_equal(codes.decode_at(levels, positions), values[positions])
    for start, stop in [(0, size), (size, size), sorted(rng.integers(0, size + 1, 2))]:
        assert np.array_equal(
            codes.decode_range(levels, start, stop), values[start:stop]
        )


def test_bit_widths_minimize_encoded_size():
    assert codes.optimal_bit_widths(np.array([7] * 99 + [60_000], np.uint32)) == [3, 13]
    assert codes.optimal_bit_widths(np.arange(2**12, dtype=np.uint32)) == [12]


def test_documents_round_trip_in_doc_id_order(spark, corpus_dir, ids_of):
    actual = sorted(
        queries.addressable_tokens(spark, corpus_dir).collect(), key=lambda r: r.start
    )
    tokenized = [
        (row["doc_id"], [*ids_of(row["text"]), 0]) for row in read_rows(corpus_dir)
    ]
    expected = Counter(
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, ids in tokenized
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in actual) == expected
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)


def test_files_contain_full_token_stream(spark, written):
    output_dir, stream = written
    documents = read_documents(spark, output_dir).orderBy("start").collect()
    assert (
        np.frombuffer(b"".join(row.ids for row in documents), "<u4").tolist() == stream
    )
    assert spark.read.parquet(f"{output_dir}/manifest").count() > 10


def test_read_tokens_supports_random_access(spark, as_if_large, written):
    output_dir, stream = written
    positions_df = spark.range(-2, len(stream) + 2).selectExpr(
        "nullif(id, -2) AS position"
    )
    assert sorted(read_tokens(positions_df, output_dir).collect()) == list(
        enumerate(stream)
    )


def test_read_tokens_partitions_positions_into_disjoint_ranges(
    spark, as_if_large, written
):
    output_dir, stream = written
    positions_df = spark.range(len(stream)).toDF("position").repartition(5)
    by_partition = read_tokens(positions_df, output_dir).groupBy(F.spark_partition_id())
    ranges = sorted(
        row[1:]
        for row in by_partition.agg(F.min("position"), F.max("position")).collect()
    )
    assert len(ranges) > 1 and all(
        last < first for (_, last), (first, _) in pairwise(ranges)
    )


def test_ignores_orphan_file_from_failed_attempt(spark, written):
    output_dir, _ = written
    n_documents = read_documents(spark, output_dir).count()
    valid_file = next(Path(output_dir, "tokens").iterdir())
    # Simulate a truncated file left by a failed task attempt.
    orphan_file = valid_file.with_name("00000-0000-stray.dac")
    orphan_file.write_bytes(valid_file.read_bytes()[:100])
    assert read_documents(spark, output_dir).count() == n_documents
    with pytest.raises(ValueError, match="cut short"):
        TokenFile.open(orphan_file.as_uri())


def test_does_not_overwrite_existing_token_files(spark, written):
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), written[0], tokenizer_file(BYTE_TOKENIZER), 0
        )


def test_encodes_full_texts_when_tokenizer_does_not_support_splitting():
    config = json.loads(read_tokenizer_json(tokenizer_file(BYTE_TOKENIZER)))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = EDGE_CASE_TEXTS[1:]
    actual = library_encoder(json.dumps(config))(pa.array(texts))
    assert actual.to_pylist() == [tokenizer.encode(text).ids for text in texts]
