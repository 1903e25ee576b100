import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedwright.llm import jobs
from feedwright.llm.bpe import TokenizerCodec, bisect_text
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, make_df

# Synthetic fragments that tokenize incorrectly if split at the wrong boundary.
FRAGMENTS = [
    "a",
    "ab",
    "The",
    " ",
    "\n",
    "\xa0",
    "'s",
    "'",
    "ll",
    "!",
    "7",
    "e",
    "İ",
    "Σ",
    "語",
    "😀",
]
FRAGMENTS += [
    "\u0301",
    "\u0316",
    "\u1100",
    "\u1161",
    "\u0344",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
RUNS = st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70, 333]))
EDGE_CASE_TEXT_STRATEGY = st.lists(RUNS, max_size=25).map(
    lambda runs: "".join(fragment * count for fragment, count in runs)
)


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_path(request.param)
    return TokenizerCodec.from_file(path), Tokenizer.from_file(path)


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        ids,
        struct.pack(f"<{len(ids)}I", *ids),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


def test_token_digests_match_reference_tokenizer(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.TOKENIZER_FILE))
    expected = []
    for row in corpus.documents().collect():
        ids, packed, decoded = reference_round_trip(tokenizer, row.text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, decoded.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(jobs.token_digests(spark, corpus.folder), expected)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(text=EDGE_CASE_TEXT_STRATEGY, piece_size=st.sampled_from([5, 90, 400]))
def test_chunked_encoding_matches_full_text_encoding(both, text, piece_size):
    codec, tokenizer = both
    texts = bisect_text(text, piece_size)
    ids = codec.encode_batch(pa.array(texts)).to_pylist()
    pieces = [
        {"place": index, "text": texts[index], "ids": ids[index]}
        for index in reversed(range(len(texts)))
    ]
    piece_type = pa.struct(
        {"place": pa.int32(), "text": pa.string(), "ids": pa.list_(pa.int32())}
    )
    merged_ids = codec.concatenate_batch(pa.array([pieces], pa.list_(piece_type)))
    assert merged_ids[0].as_py() == reference_round_trip(tokenizer, text)[0]


def test_encode_handles_edge_cases_and_long_texts(spark, both):
    codec, tokenizer = both
    long_text = generate_text(random.Random(1), 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        long_text.replace(" ", ""),
        "a" * 30_001,
        " " * 9000 + "end",
        "<|endoftext|>" * 999,
    ]
    rows = [(None if n % 3 else 1, text, n, "old") for n, text in enumerate(texts)]
    result = codec.encode(
        make_df(spark, f"{DOCUMENT_SCHEMA}, row int, ids string", rows),
        round_trip=True,
        piece_size=1000,
    )
    assert result.columns == ["doc_id", "row", "ids", "packed_ids", "decoded"]
    actual = sorted(map(tuple, result.collect()), key=lambda row: row[1])
    assert actual == [
        (doc_id, n, *reference_round_trip(tokenizer, text))
        for doc_id, text, n, _ in rows
    ]


def test_byte_level_round_trip_is_lossless(spark):
    codec = TokenizerCodec.from_file(tokenizer_path("byte_bpe_50k.json"))
    decoded = codec.decode(
        codec.encode(
            create_documents_df(spark, EDGE_CASE_TEXTS).select("text"), piece_size=4
        )
    )
    assert_same_rows(
        decoded.select("decoded"), [(text or "",) for text in EDGE_CASE_TEXTS]
    )


def test_decode_skips_invalid_token_ids(spark, both):
    codec, tokenizer = both
    decoded = codec.decode(
        make_df(
            spark, "ids array<int>", [(None,), ([],), ([300, None, -1, 10**6, 400],)]
        )
    )
    assert [row.decoded for row in decoded.collect()] == [
        "",
        "",
        tokenizer.decode([300, 400]),
    ]


def test_empty_table(spark, both):
    assert (
        both[0].encode(create_documents_df(spark, []), round_trip=True).collect() == []
    )
