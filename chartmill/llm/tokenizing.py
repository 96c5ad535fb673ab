"""Encode documents to token ids and decode them with a byte-level BPE vocabulary, without a shuffle."""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm.arrays import (
    byte_lengths,
    split_bytes,
    concat_bytes,
    sizes_to_offsets,
    slice_by_size,
)
from chartmill.llm.byte_pairs import INSIDE, BpeVocabulary
from chartmill.llm.columns import encode_utf8
from chartmill.llm.word_splitting import word_offsets
from chartmill.llm.workers import batch_udf

# Bytes that map to their own code point in a vocabulary file. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

# Words are deduplicated within each slice before encoding.
_BYTES_PER_SLICE = 2**21
_TOKENS_PER_SLICE = 2**18


class Tokenizer:
    """A byte-level BPE tokenizer built from the JSON format of the `tokenizers` library.

    Added tokens are recognized in the input but never inserted. No truncation or padding is applied.
    """

    def __init__(self, definition: dict):
        _validate_byte_level_bpe(definition)
        extra_code_points = count(0x100)
        char_to_byte = {
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points)): byte
            for byte in range(256)
        }
        vocab = definition["model"]["vocab"]
        self._added = {
            token["content"]: token["id"]
            for token in definition.get("added_tokens", [])
        }
        tokens = [b""] * (1 + max([*vocab.values(), *self._added.values()]))
        for token, token_id in vocab.items():
            if token not in self._added:
                tokens[token_id] = bytes(char_to_byte[char] for char in token)
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        )
        self.byte_pairs = BpeVocabulary(
            tokens, [(vocab[left], vocab[right]) for left, right in merges]
        )
        for token, token_id in self._added.items():
            tokens[token_id] = token.encode()
        self._spellings = pa.array([*tokens, b""], pa.binary())
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text, given as UTF-8 bytes, to a list of token ids."""
        chunks = (
            self._encode_slice(texts[row_slice])
            for row_slice in slice_by_size(byte_lengths(texts), _BYTES_PER_SLICE)
        )
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *chunks])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Unknown ids are skipped; invalid UTF-8 is replaced with U+FFFD."""
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        unknown_id = len(self._spellings) - 1
        texts = [pa.array([], pa.string())]
        for row_slice in slice_by_size(lengths, _TOKENS_PER_SLICE):
            ids = token_ids[row_slice].flatten().fill_null(unknown_id).to_numpy()
            token_bytes = self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            text_bytes = pc.binary_join(
                _to_list_array(token_bytes, sizes_to_offsets(lengths[row_slice])), b""
            )
            texts.append(
                pa.array(
                    [text.decode(errors="replace") for text in text_bytes.to_pylist()],
                    pa.string(),
                )
            )
        return pa.concat_arrays(texts)

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        """Split the texts on added tokens, encode the passages between them, and reinsert the added token ids."""
        split_texts = [
            self._added_pattern.split(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        passages = pa.array(
            [passage for parts in split_texts for passage in parts[::2]], pa.string()
        )
        ids, offsets = self._encode_passages(*concat_bytes(passages))
        first_passage_indices = sizes_to_offsets(
            [len(parts) // 2 + 1 for parts in split_texts]
        )
        added_ids = [
            self._added[token] for parts in split_texts for token in parts[1::2]
        ]
        ids = np.insert(ids, np.delete(offsets, first_passage_indices), added_ids)
        return _to_list_array(
            ids,
            offsets[first_passage_indices]
            + first_passage_indices
            - np.arange(len(first_passage_indices)),
        )

    def _encode_passages(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all passages and the passage offsets into them."""
        word_boundaries = word_offsets(data, offsets)
        words = split_bytes(data, word_boundaries).dictionary_encode()
        distinct_data, distinct_offsets = concat_bytes(words.dictionary)
        encoding = self.byte_pairs.encode(distinct_data, distinct_offsets)
        is_token = encoding != INSIDE
        distinct_ids = _to_list_array(
            encoding[is_token].astype(np.int32),
            sizes_to_offsets(is_token)[distinct_offsets],
        )
        ids_by_word = distinct_ids.take(words.indices)
        return (
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[np.searchsorted(word_boundaries, offsets)],
        )


def _to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
    ]
    for token in definition.get("added_tokens", []):
        unsupported_options += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def load_tokenizer(filename: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer file from `folder` (default: `$TOKENIZER_DIR`). Only the driver needs the file."""
    return _parse_tokenizer(
        Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
    )


@lru_cache(maxsize=2)
def _parse_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(json.loads(definition))


def tokenizer_udf(
    tokenizer: Tokenizer,
    function: Callable[[Tokenizer, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    """Wrap `function` as an Arrow UDF. The tokenizer is broadcast, as its size depends only on its file."""
    broadcast_tokenizer = SparkSession.active().sparkContext.broadcast(tokenizer)

    def apply_tokenizer(values: pa.Array) -> pa.Array:
        return function(broadcast_tokenizer.value, values)

    return batch_udf(apply_tokenizer, return_type)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a `token_ids` column by encoding each document's full `text`.

    Null or empty text yields no tokens. Encoding is O(n log n) in word length, even for very long words. Rows
    are encoded independently, so null ids and duplicates need no special handling. Empty input returns no rows.
    """
    return docs.withColumn(
        "token_ids",
        tokenizer_udf(tokenizer, Tokenizer.encode, "array<int>")(encode_utf8("text")),
    )


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a `text` column by decoding `token_ids`. Null `token_ids` decode to an empty string."""
    return encoded_df.withColumn(
        "text", tokenizer_udf(tokenizer, Tokenizer.decode, "string")(F.col("token_ids"))
    )
