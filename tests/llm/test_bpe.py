"""Test speculative byte-pair encoding against the tokenizers library and a naive implementation."""

import json
import random
import string
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries, tokenizing
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER
from tallyhouse.llm.merge_table import MergeTable
from tallyhouse.llm.tokenizing import (
    library_encoder,
    read_tokenizer_json,
    tokenizer_file,
)
from tests.llm.support import EDGE_CASE_TEXTS, prose, read_rows


def apply_merges_naively(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


def make_merge_table(merges: list[tuple[str, str]]) -> tuple[MergeTable, list[str]]:
    vocab = ["a", "b", *(left + right for left, right in merges)]
    return (
        MergeTable({token: token_id for token_id, token in enumerate(vocab)}, merges),
        vocab,
    )


def encode_to_tokens(
    table: MergeTable, vocab: list[str], words: list[str]
) -> list[list[str]]:
    char_ids = np.array([vocab.index(char) for char in "".join(words)])
    encoded = table.encode(char_ids, lengths_to_offsets([*map(len, words)]))
    return [[vocab[token_id] for token_id in ids] for ids in encoded.to_pylist()]


def generate_merges(seed: int) -> list[tuple[str, str]]:
    rng, merges = random.Random(seed), {}
    while len(merges) < 16:
        left, right = rng.choices(["a", "b", *merges], k=2)
        if len(left + right) < 7:
            merges.setdefault(left + right, (left, right))
    return list(merges.values())


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate fuzz inputs by concatenating edge-case text fragments and random characters."""
    rng = random.Random(7)
    source_text = " ".join(text[:60] for text in EDGE_CASE_TEXTS[1:])

    def generate_fragment() -> str:
        start = rng.randrange(len(source_text))
        random_char = chr(rng.choice([rng.randrange(0x250), rng.randrange(0xD800)]))
        return rng.choice(
            [
                source_text[start : start + rng.randint(1, 15)],
                random_char,
                rng.choice(" \n.,'s"),
            ]
        )

    return [
        "".join(generate_fragment() for _ in range(rng.randrange(12)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("seed", range(12))
def test_short_words_match_naive_bpe_with_random_merges(seed):
    merges = generate_merges(seed)
    table, vocab = make_merge_table(merges)
    words = ["".join(word) for size in range(10) for word in product("ab", repeat=size)]
    assert encode_to_tokens(table, vocab, words) == [
        apply_merges_naively(word, merges) for word in words
    ]

    reachable_ids = [
        i
        for i, token in enumerate(vocab)
        if apply_merges_naively(token, merges) == [token]
    ]
    pairs = [
        [vocab[left], vocab[right]] for left, right in product(reachable_ids, repeat=2)
    ]
    actual = table.compatible(*np.array(list(product(reachable_ids, repeat=2))).T)
    assert actual.tolist() == [
        apply_merges_naively("".join(pair), merges) == pair for pair in pairs
    ]


def test_falls_back_to_merging_only_when_speculation_fails(monkeypatch):
    table, vocab = make_merge_table([("b", "b"), ("a", "b")])
    original_merge, merged_chars = table.merge, []

    def merge_spy(char_ids, word):
        merged_chars.extend(vocab[char_id] for char_id in char_ids)
        return original_merge(char_ids, word)

    monkeypatch.setattr(table, "merge", merge_spy)
    actual = encode_to_tokens(table, vocab, ["abab", "abb", "bba"])
    assert (actual, "".join(merged_chars)) == (
        [["ab", "ab"], ["a", "bb"], ["bb", "a"]],
        "abb",
    )


def test_round_trip_digests_match_tokenizers_library(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    expected = Counter()
    for row in read_rows(corpus_dir):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        ] += 1
    assert Counter(queries.bpe_round_trip(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_codec_matches_tokenizers_library_on_fuzzed_input(spark, name):
    path = tokenizer_file(name)
    texts = generate_fuzz_texts(5000)
    texts.append("".join(random.Random(1).choices(string.ascii_lowercase, k=100_000)))
    tokenizer = Tokenizer.from_file(path)
    codec = BytePairCodec(path)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    df = spark.createDataFrame(pa.table({"text": texts}))
    assert [ids for [ids] in df.select(codec.encode("text")).collect()] == expected
    assert (
        library_encoder(read_tokenizer_json(path))(pa.array(texts)).to_pylist()
        == expected
    )

    # Dropping token IDs splits multi-byte characters.
    subsampled_ids = [ids[::step] for ids in expected for step in (1, 2)]
    df = spark.createDataFrame(
        pa.table({"ids": [*subsampled_ids, None, [None, -1, 10**6, 70]]})
    )
    assert [text for [text] in df.select(codec.decode("ids")).collect()] == [
        tokenizer.decode(ids, skip_special_tokens=False)
        for ids in [*subsampled_ids, [], [70]]
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    encode = library_encoder(read_tokenizer_json(tokenizer_file(BYTE_TOKENIZER)))
    batches = [pa.array([prose(seed)]) for seed in (1, 2, 1)]
    expected = [encode(texts) for texts in batches]
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 0)
    assert [encode(texts) for texts in batches] == expected


def test_rejects_unsupported_tokenizers(tmp_path):
    config = json.loads(read_tokenizer_json(tokenizer_file(BYTE_TOKENIZER)))
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="not a plain"):
        BytePairCodec(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="one merge"):
        make_merge_table([("ab", "b"), ("a", "b")])
