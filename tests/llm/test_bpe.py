"""Tests for byte-pair encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthmap import SettingsError
from hearthmap.llm import bpe
from hearthmap.llm.queries import VOCABULARY_FILE, document_tokens
from tests.llm.support import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

FRAGMENTS = (
    "a",
    "aa",
    "ab",
    "'s",
    "'",
    "!",
    " ",
    "\xa0",
    "\x1c",
    "7",
    "İ",
    "ΑΣ",
    "é",
    "😀",
)


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="module")
def vocabulary(path) -> bpe.Vocabulary:
    return bpe.Vocabulary.load(path)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(str(path))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
    )
)
def test_batch_encoding_matches_reference(vocabulary, library, texts):
    chunks = vocabulary.encode(pa.array([*texts, ""]))
    actual = [ids for _, chunk in chunks for ids in chunk.to_pylist()]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in [*texts, ""]
    ]


def test_document_tokens_matches_reference(spark, small_dir, library):
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        results = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = (hashlib.sha256(result).hexdigest() for result in results)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(document_tokens(spark, small_dir).collect()) == sorted(expected)


def test_encodes_and_decodes_edge_case_rows(spark, vocabulary, library):
    texts = [
        None,
        "",
        " \n",
        *["Hi<|startoftext|>"] * 2,
        "a" * 30_001,
        generate_text(60_000, 1),
    ]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(docs.limit(0), vocabulary).count() == 0


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [([0, None, -1, 999_999, 1],), (None,)], "ids array<long>"
    )
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == ['! "', ""]


def test_load_rejects_unsupported_tokenizer(path):
    with pytest.raises(SettingsError, match="word ends"):
        bpe.Vocabulary.load(path.with_name("byte_bpe_50k.json"))
