"""Tests for encoding and decoding, using the `tokenizers` library as the reference."""

import json
import os
import struct
import sys
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from chartmill.llm.arrays import concat_bytes
from chartmill.llm.corpus import read_corpus_table
from chartmill.llm.queries import VOCABULARY_FILE, token_digests
from chartmill.llm.tokenizing import (
    Tokenizer,
    decode_documents,
    encode_documents,
    load_tokenizer,
)
from chartmill.llm.word_splitting import word_offsets
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    collect_and_check_passthrough,
    create_documents_df,
    make_edge_case_documents,
    generate_random_text,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"asT'1é漢😀!-\n\t\0\x1c\x85\xa0́ ",
    "  ",
    "ll",
    "re",
    "the",
    "aaaa",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def ours() -> Tokenizer:
    return load_tokenizer(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def theirs() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def encode_with_reference(
    reference_tokenizer: tokenizers.Tokenizer, text: str | None
) -> list[int]:
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=5
    )
)
def test_encoding_matches_reference_and_round_trips(ours, theirs, texts):
    encoded = ours.encode(pa.array(texts, pa.binary()))
    assert encoded.to_pylist() == [
        encode_with_reference(theirs, text) for text in texts
    ]
    assert ours.decode(encoded).to_pylist() == texts


def test_unicode_character_classes_match_reference(theirs):
    code_points = (
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    )
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
    )
    words = theirs.pre_tokenizer.pre_tokenize_str(text)
    assert np.diff(word_offsets(*concat_bytes(pa.array([text])))).tolist() == [
        len(word) for word, _ in words
    ]


def test_token_pairs_are_compatible_iff_they_reencode_unchanged(ours, theirs):
    pairs = np.random.default_rng(0).integers(3000, size=(20_000, 2))
    expected = [
        [
            token.id
            for token in theirs.model.tokenize("".join(map(theirs.id_to_token, pair)))
        ]
        == pair
        for pair in pairs.tolist()
    ]
    assert (
        ours.byte_pairs.compatible(*pairs.T).tolist() == expected
        and len(set(expected)) == 2
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decoding_arbitrary_ids_matches_reference(ours, theirs, token_ids):
    decoded = ours.decode(pa.array([token_ids, None, [None, -1]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        theirs.decode(token_ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(
            json.loads(
                Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
                    encoding="utf-8"
                )
            )
        )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *make_edge_case_documents(),
            (1, generate_random_text(0, 2000).replace(" ", "")),
        ],
    ],
    ids=["empty", "odd"],
)
def test_document_encoding_round_trips(spark, ours, theirs, rows):
    encoded_df = encode_documents(
        with_clashing_columns(create_documents_df(spark, rows), "token_ids"), ours
    )
    actual = collect_and_check_passthrough(
        decode_documents(encoded_df, ours), "doc_id", "text", "token_ids"
    )
    expected = [
        (doc_id, text or "", *encode_with_reference(theirs, text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(doc_id, text, *token_ids) for doc_id, text, token_ids in actual], expected
    )


def test_sample_digests_match_reference(spark, sample, theirs):
    def compute_digests(text: str) -> tuple:
        token_ids = encode_with_reference(theirs, text)
        return (
            len(token_ids),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    rows = collect_rows(read_corpus_table(spark, sample, "documents"), "doc_id", "text")
    assert_same_rows(
        collect_rows(token_digests(spark, sample)),
        [(doc_id, *compute_digests(text)) for doc_id, text in rows],
    )
