"""Tokenize a corpus, using a cache to avoid re-encoding repeated words.

Texts are split into pieces at boundaries that no token can span. Each task encodes a distinct piece
once, caches its token ids, and assembles each text's ids from the cache.
"""

import codecs
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import count
from operator import attrgetter, or_
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    map_text_batches,
    slice_by_size,
)
from tallyhouse.llm.words import is_space

# Every slice is hashed together with the cached pieces, so slices are larger than elsewhere.
SLICE_BYTES = 6 << 20

# Latin letters with an optional leading space. This is a single word in every Unicode version.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# A task clears its cache once the pieces and their token ids exceed this size.
_MEMORY_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 17
_PUNCTUATION = ".,"
_MAX_WHITESPACE_CODE_POINT = ord("\N{IDEOGRAPHIC SPACE}")

# Normalizer and pre-tokenizer configs, in tokenizer JSON format, for which splitting is safe.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPLITTABLE_CONFIGS = (
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        _LOWERCASE_NORMALIZER,
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_PRE_TOKENIZER, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer's file. The folder defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON. It is serialized with the tasks, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


def token_ids(text: Column | str, tokenizer_path: str) -> Column:
    """Return each text's token ids, without truncating or adding special tokens. Null gives []."""
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    return map_text_batches(
        text, lambda: library_encoder(tokenizer_json), "array<int>", SLICE_BYTES
    )


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Count each text's tokens, without truncating or adding special tokens. Null gives 0."""
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def make_token_counter():
        encode = library_encoder(tokenizer_json)
        return lambda texts: encode(texts).value_lengths().cast(pa.int64())

    return map_text_batches(text, make_token_counter, "bigint", SLICE_BYTES)


def library_encoder(tokenizer_json: str) -> "PieceEncoder":
    """Return an encoder whose output matches that of the `tokenizers` library on unsplit texts."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    can_split = is_splittable(json.loads(tokenizer_json))
    use_fast_path = can_split and tokenizer.normalizer is None
    tokenize = tokenizer.model.tokenize
    alphabet = byte_alphabet()
    get_id = attrgetter("id")

    def encode_pieces(pieces: list[str]) -> pa.ListArray:
        ids, offsets = [], [0]
        for piece in pieces:
            # Pre-tokenization dominates the library's runtime, and a plain word doesn't need it.
            if use_fast_path and PLAIN_WORD.fullmatch(piece):
                ids += map(get_id, tokenize(to_byte_level_text(piece, alphabet)))
            else:
                ids += tokenizer.encode(piece, add_special_tokens=False).ids
            offsets.append(len(ids))
        return to_list_array(pa.array(ids, pa.int32()), np.array(offsets))

    return PieceEncoder(encode_pieces, can_split)


def byte_alphabet() -> str:
    """Return the 256 printable characters that represent bytes in byte-level vocabularies."""
    substitutes = map(chr, count(256))
    latin1 = map(chr, range(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in latin1
    )


def to_byte_level_text(text: str, alphabet: str) -> str:
    """Map the UTF-8 bytes of a text to the byte-level alphabet."""
    return codecs.charmap_decode(text.encode(), "strict", alphabet)[0]


def is_splittable(config: dict) -> bool:
    """Return whether a tokenizer is known to produce the same ids for split and unsplit text."""
    added_tokens_safe = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(char.isspace() or char in _PUNCTUATION for char in token["content"])
        for token in config["added_tokens"]
    )
    return (
        added_tokens_safe
        and (config["normalizer"], config["pre_tokenizer"]) in _SPLITTABLE_CONFIGS
    )


class PieceEncoder:
    """Encodes texts as lists of token ids, calling `encode_pieces` only on cache misses.

    If `cuts` is false, each text is treated as a single piece.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], pa.ListArray], cuts: bool):
        self._encode_pieces = encode_pieces
        self._cuts = cuts
        self._ends_space = _suffix_byte_pair_mask(
            filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
        )
        self._ends_letter = _suffix_byte_pair_mask(
            filter(PLAIN_WORD.fullmatch, map(chr, range(256)))
        )
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        data, text_offsets = to_byte_buffer(texts)
        piece_offsets = (
            self._find_cuts(data, text_offsets)
            if self._cuts
            else np.unique(text_offsets)
        )
        n_cached = len(self._pieces)
        dict_array = pa.concat_arrays(
            [self._pieces, to_binary_array(data, piece_offsets)]
        ).dictionary_encode()
        self._pieces = dict_array.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, *self._encode(dict_array.dictionary[n_cached:])]
        )
        ids = self._ids.take(dict_array.indices[n_cached:])
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _encode(self, pieces: pa.Array) -> Iterator[pa.ListArray]:
        for batch_slice in slice_by_size(
            np.diff(to_byte_buffer(pieces)[1]), _BYTES_PER_CALL
        ):
            raw_pieces = pieces[batch_slice].to_numpy(zero_copy_only=False)
            yield self._encode_pieces(
                [piece.decode(errors="replace") for piece in raw_pieces]
            )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _find_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split.

        Splits fall between texts, at the start of whitespace, before a period or comma that follows
        a letter, and after a lone newline that precedes a letter.
        """
        is_split = np.zeros(len(data) + 1, bool)
        spaces = 2 + np.flatnonzero(is_space(data[2:]))
        spaces = spaces[~self._ends_space[data[spaces - 2], data[spaces - 1]]]
        punctuation = 2 + np.flatnonzero(
            reduce(or_, (data[2:] == byte for byte in _PUNCTUATION.encode()))
        )
        punctuation = punctuation[
            self._ends_letter[data[punctuation - 2], data[punctuation - 1]]
        ]
        line_starts = 1 + spaces[(data[spaces] == ord("\n")) & (spaces + 1 < len(data))]
        line_starts = line_starts[
            self._ends_letter[data[line_starts - 1], data[line_starts]]
        ]
        is_split[spaces] = is_split[punctuation] = is_split[line_starts] = True
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)


def _suffix_byte_pair_mask(characters: Iterable[str]) -> np.ndarray:
    """Return a mask of the possible last two bytes of a text that ends in one of `characters`."""
    mask = np.zeros((256, 256), bool)
    for character in characters:
        *prefix, last_byte = character.encode()
        mask[prefix[-1] if prefix else slice(None), last_byte] = True
    return mask
