import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwise.llm import bpe, queries
from reelwise.llm.corpus import VOCABULARY_FILE, load_production_vocabulary
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\u00a0",
    "<|endoftext|>",
    "aa",
    "1",
]
ASSIGNED_UNICODE_PLANES = [0, 1, 2, 3, 14]


@pytest.fixture(scope="module")
def vocabulary():
    return load_production_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map("".join)
)
def test_token_ids_match_tokenizers_library_for_arbitrary_text(encoder, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text])).to_pylist() == [expected]


@pytest.mark.parametrize("plane", ASSIGNED_UNICODE_PLANES)
def test_pre_tokenization_matches_library_for_every_character(
    vocabulary, library, plane
):
    code_points = (
        c
        for c in range(plane * 0x10000, (plane + 1) * 0x10000)
        if not 0xD800 <= c < 0xE000
    )
    # The split reveals each character's class: letters group with "a", digits with "0", symbols with "?".
    text = "".join(f"a{character}0?{character}" for character in map(chr, code_points))
    expected = [
        text[start:end]
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert vocabulary.splitter.pieces(text) == expected


def test_token_ids_match_library_for_rare_and_recent_unicode_characters(
    encoder, library
):
    texts = [
        "\u0c5c's",
        "\U000323b0's",
        "\U00020000's",
        "1\U00011de0'll",
        "'\U0001d42c 🙂's",
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library.encode(t).ids for t in texts
    ]


def test_round_trip_digests_match_library(spark, corpus, library):
    result = queries.token_round_trip(spark, corpus.folder)
    expected = []
    for doc_id, text in corpus.documents.select("doc_id", "text").collect():
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert get_executed_plan(result).count("token_ids(text") == 1
    assert_same_rows(result, expected)


def test_round_trip_preserves_edge_case_rows(frame, vocabulary, library):
    texts = [
        None,
        "",
        " \n",
        "a" * 100_000,
        generate_text(1, 50_000),
        "日本語 🙂<|endoftext|>\x00",
        "x",
        "x",
    ]
    documents = with_conflicting_columns(
        frame((None, text) for text in texts), "token_ids", "decoded"
    )
    rows = bpe.decode(bpe.encode(documents, vocabulary), vocabulary).collect()
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert [row.token_ids for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert bpe.decode(bpe.encode(frame([]), vocabulary), vocabulary).collect() == []


def test_decode_tolerates_malformed_token_ids(frame, vocabulary, library):
    partial_character_ids = library.encode("日").ids[:1]
    id_lists = [None, [], [64, None, -1, 10**6, 65], partial_character_ids]
    decoded = bpe.decode(frame(zip(id_lists), "token_ids array<int>"), vocabulary)
    assert [row.decoded for row in decoded.collect()] == ["", "", "ab", "\ufffd"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
