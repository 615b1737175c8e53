"""Column encoding and decoding with a byte-level BPE tokenizer file.

The tokenizers library is used only to normalize and pre-tokenize text other than plain words, which
keeps Unicode handling consistent with it. Token IDs come from `merge_table`, and decoding looks
them up in the vocabulary.
"""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import tokenizing
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    map_text_batches,
    slice_by_size,
)
from tallyhouse.llm.merge_table import MergeTable
from tallyhouse.llm.tokenizing import (
    PLAIN_WORD,
    SLICE_BYTES,
    PieceEncoder,
    to_byte_level_text,
)

_IDS_PER_BATCH = 1 << 19
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


class BytePairCodec:
    """A byte-level BPE codec that matches the tokenizers library, without truncation or padding.

    No special tokens are added, but those present in the text are encoded and are preserved when
    decoding. The methods return columns, so every row, including duplicates, gets its own result
    and column names can't collide. Unsupported tokenizer files raise ValueError.
    """

    def __init__(self, tokenizer_path: str):
        config = json.loads(tokenizing.read_tokenizer_json(tokenizer_path))
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or not tokenizing.is_splittable(config)
            or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
            or any(token["normalized"] for token in config["added_tokens"])
        ):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(vocabulary, merges)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._splitter = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}}
        )

        self._alphabet = tokenizing.byte_alphabet()
        self._letter_ids = np.zeros((max(map(ord, self._alphabet)) + 1, 2), np.int64)
        for char in self._alphabet:
            self._letter_ids[ord(char)] = (
                vocabulary[char],
                vocabulary[char + word_suffix],
            )

        byte_decoder = {ord(char): byte for byte, char in enumerate(self._alphabet)}
        id_to_bytes = {
            token_id: (
                token.translate(byte_decoder).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in vocabulary.items()
        } | {token_id: token.encode() for token, token_id in self._special.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if decoder else b" "

    def encode(self, text: Column | str) -> Column:
        """Encode each text in full as token IDs. Null or empty text yields an empty array."""
        return map_text_batches(text, self._encoder, "array<int>", SLICE_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token IDs to text.

        Null and unknown IDs are skipped, a null array yields an empty string, and invalid UTF-8 is
        replaced with U+FFFD. If the file specifies no decoder, tokens are joined with spaces.
        """

        @F.arrow_udf("string")
        def decode_ids(batch: pa.Array) -> pa.Array:
            return self._decode(batch)

        return decode_ids(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of token `ids` and `decoded` text."""

        def make_transform():
            encode = self._encoder()

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, self._decode(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        return map_text_batches(
            text,
            make_transform,
            "struct<ids: array<int>, decoded: string>",
            SLICE_BYTES,
        )

    def _encoder(self) -> PieceEncoder:
        pre_tokenize = self._word_splitter()
        special_ids = pa.array(
            [[n] for n in self._special.values()], pa.list_(pa.int32())
        )

        def encode_pieces(pieces: list[str]) -> pa.ListArray:
            piece_words = [pre_tokenize(piece) for piece in pieces]
            row_index = {
                token_id: row for row, token_id in enumerate(self._special.values())
            }
            rows = [
                row_index.setdefault(w, len(row_index))
                for words in piece_words
                for w in words
            ]
            encoded = self._encode_words(list(row_index)[len(self._special) :])
            ids = pa.concat_arrays([special_ids, encoded]).take(
                np.array(rows, np.int64)
            )
            word_offsets = lengths_to_offsets([*map(len, piece_words)])
            return to_list_array(ids.values, ids.offsets.to_numpy()[word_offsets])

        return PieceEncoder(encode_pieces, cuts=True)

    def _word_splitter(self) -> Callable[[str], list[str | int]]:
        """Return a function that pre-tokenizes text into byte-level words and special token IDs."""
        tokenizer = Tokenizer.from_str(self._splitter)
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def pre_tokenize(piece: str) -> list[str | int]:
            if PLAIN_WORD.fullmatch(piece) and not special_pattern.search(piece):
                word = piece.lstrip().lower() if normalizer else piece
                return [to_byte_level_text(word, self._alphabet)]
            words = []
            for part in special_pattern.split(piece):
                if part in self._special:
                    words.append(self._special[part])
                else:
                    normalized = normalizer.normalize_str(part) if normalizer else part
                    words += [
                        word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    ]
            return words

        return pre_tokenize

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        offsets = lengths_to_offsets([*map(len, words)])
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        char_ids = self._letter_ids[code_points, 0]
        char_ids[offsets[1:] - 1] = self._letter_ids[code_points[offsets[1:] - 1], 1]
        return self._merges.encode(char_ids, offsets)

    def _decode(self, batch: pa.ListArray) -> pa.Array:
        lengths = batch.value_lengths().fill_null(0).to_numpy()
        texts = []
        is_valid_id = np.append(
            self._spellings.is_valid().to_numpy(zero_copy_only=False), False
        )
        for row_slice in slice_by_size(lengths, _IDS_PER_BATCH):
            ids = batch[row_slice].flatten().fill_null(-1).to_numpy()
            valid_indices = np.flatnonzero(
                is_valid_id[ids.clip(-1, len(self._spellings))]
            )
            offsets = np.searchsorted(
                valid_indices, lengths_to_offsets(lengths[row_slice])
            )
            tokens = to_list_array(self._spellings.take(ids[valid_indices]), offsets)
            joined = pc.binary_join(tokens, self._separator)
            texts += [text.decode(errors="replace") for text in joined.to_pylist()]
        return pa.array(texts, pa.string())
