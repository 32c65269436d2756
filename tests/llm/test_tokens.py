"""Token ids and counts equal those of the public libraries."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm import byte_pairs, token_counts

PARTS = ["a", "then", " ", "  ", "\n", "'s", "'", "é", "17", "\x1c", "\u00a0", "\u3000", "漢", "!", "don't", "\t", "😀", "\u0301", "<|endoftext|>"]
texts = st.lists(st.sampled_from(PARTS), max_size=50).map("".join) | st.text(max_size=40)


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.codec(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_perfect_hash_gives_each_key_its_slot(codec):
    assert sorted(codec.whole[key] for key in codec.keys) == list(range(len(codec.keys)))


@settings(max_examples=400, deadline=None)
@given(text=texts)
def test_ids_equal_the_library_and_decode(codec, library, text):
    ids = codec.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_long_word(codec, library):
    word = "ab" * 5000
    assert codec.encode(word).tolist() == library.encode_ordinary(word)


@cache
def small_counter():
    return token_counts.TokenCounter(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(), chunk=16, overlap=3)


@settings(max_examples=300, deadline=None)
@given(text=texts)
def test_spliced_counts_equal_the_library(text):
    small = small_counter()
    whole = len(small.tokenizer.encode(text, add_special_tokens=False))
    assert small.count(text) == small.count_chunks(text) == whole


def test_odd_documents(documents, vocabulary):
    library = Tokenizer.from_file(f"{vocabulary}/byte_bpe_50k.json")
    rows = documents().collect()
    want = sorted((str(r.doc_id), len(library.encode(r.text or "").ids)) for r in rows)
    encoded = byte_pairs.token_digests(byte_pairs.encode_texts(documents(), f"{vocabulary}/byte_bpe_50k.tiktoken"))
    counted = token_counts.count_tokens(documents(), f"{vocabulary}/byte_bpe_50k.json")
    for df in (encoded, counted):
        assert sorted((str(r.doc_id), r.n_tokens) for r in df.collect()) == want
    assert byte_pairs.encode_texts(documents([]), f"{vocabulary}/byte_bpe_50k.tiktoken").isEmpty()
    assert token_counts.count_tokens(documents([]), f"{vocabulary}/byte_bpe_50k.json").isEmpty()
