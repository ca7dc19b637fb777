"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import json
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depotwatch.llm import bpe
from depotwatch.llm.queries import TOKENIZER, token_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    make_random_text,
    records,
    read_sample_rows,
    with_conflicting_columns,
)

SPECIAL_TOKEN_TEXT = "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> </w>"
TEXTS = [
    *EDGE_CASE_TEXTS,
    SPECIAL_TOKEN_TEXT,
    "a" * 30_001,
    make_random_text(1, 20_000),
    "twice",
    "twice",
]


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def path(request) -> str:
    return bpe.tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codec(path) -> bpe.Codec:
    return bpe.Codec(Path(path).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def test_encode_and_decode_match_reference_on_edge_cases(spark, path, library):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, "no id"), *[(7, text) for text in TEXTS]])
    )
    result = records(bpe.decode(bpe.encode(docs, path), path))
    assert len(result) == len(TEXTS) + 1
    for row in result:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["token_ids"], row["decoded"]) == (
            ids,
            library.decode(ids, skip_special_tokens=False),
        )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab'sé\u0301 \n<|>1"), max_size=4))
def test_encode_matches_reference_on_arbitrary_text(codec, library, texts):
    encoded = codec.encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_words_are_split_only_at_unmergeable_byte_pairs(codec):
    assert np.flatnonzero(
        codec.forced_cuts(np.frombuffer(b"nation", np.uint8))
    ).tolist() == [5]
    assert np.flatnonzero(
        codec.forced_cuts(np.frombuffer(b"naq\0tion", np.uint8))
    ).tolist() == [2, 3, 7]


def test_encode_matches_reference_on_latin_and_adjacent_unicode_blocks(codec, library):
    texts = [f"{c} a{c}{c}b 1{c}. '{c} {c}'S" for c in map(chr, range(0x400))]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_decoding_skips_null_and_unknown_ids(spark, path, library):
    df = spark.sql(
        "select explode(array(array(320, null, -1, 999999, 321), array(), null)) as token_ids"
    )
    assert [row["decoded"] for row in records(bpe.decode(df, path))] == [
        library.decode([320, 321]),
        "",
        "",
    ]


def test_handles_invalid_utf8_and_empty_input(spark, path, library):
    invalid_utf8_df = spark.sql(
        "select 1L as doc_id, cast(x'61ff62' as string) as text"
    )
    assert (
        bpe.encode(invalid_utf8_df, path).select("token_ids").first()[0]
        == library.encode("a\ufffdb").ids
    )
    assert (
        records(bpe.decode(bpe.encode(make_documents_df(spark, []), path), path)) == []
    )


def test_rejects_unsupported_tokenizer_config(path):
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(json.dumps(spec))


def test_token_digests_hashes_all_sample_documents_in_one_pass(spark, samples, capsys):
    tokenizer = Tokenizer.from_file(bpe.tokenizer_path(TOKENIZER))
    expected = {}
    for doc in read_sample_rows(samples / "sf0.001", "documents"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[doc["doc_id"]] = [
            len(ids),
            *[sha256(text.encode()).hexdigest() for text in texts],
        ]
    result = token_digests(spark, str(samples / "sf0.001"))
    plan = get_physical_plan(result, capsys)
    assert "Exchange" not in plan and plan.count("token_ids_and_text(") == 1
    assert {doc_id: values for doc_id, *values in result.collect()} == expected
