"""Test token counts and IDs against the tokenizer libraries' output on unsplit texts."""

import os
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import make_corpus_df, edge_case_rows, load_sample_rows
from tests.support import bag, data_folder, get_physical_plan
from tillbook.llm.queries import token_counts
from tillbook.llm.tokens import Encoder, Vocabulary, _split_segments, count_tokens

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [*" \r\n\t.,'~sA1é́  ▁Σ語\x1c", " ", "the", "'ll", "<|endoftext|>"]


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=str(tokenizer_path(name))).encode
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    return Encoder(
        Vocabulary(tokenizer_path(name).suffix, tokenizer_path(name).read_bytes())
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = edge_case_rows() + load_sample_rows(spark)
    expected = (
        (n, len((text or "").encode()), len(library(name)(text or "")))
        for n, text in rows
    )
    assert bag(count_tokens(make_corpus_df(spark, rows), name)) == Counter(expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)
)
def test_segmentation_preserves_token_ids(name, texts):
    token_ids = encoder(name).encode(pa.array(texts))
    assert b" " in encoder(name).cuts_before
    assert [token_ids[n].tolist() for n in range(len(texts))] == list(
        map(library(name), texts)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_include_trailing_spaces(name):
    texts = ["end ", "", " ", "end  ", "! "]
    expected = [len(library(name)(text)) for text in texts]
    assert encoder(name).lengths(pa.array(texts)).tolist() == expected


@pytest.mark.parametrize("separator", ["\t", "\r\n", "  ", "\n\n"])
def test_segments_long_text_without_single_spaces(separator):
    text = separator.join(map(str, range(5_000)))
    word_encoder = encoder(TOKENIZER_FILES[0])
    assert (
        len(_split_segments(pa.array([text]), "", word_encoder.cuts_before)[0]) == 5_000
    )
    assert word_encoder.encode(pa.array([text]))[0].tolist() == library(
        TOKENIZER_FILES[0]
    )(text)


def test_text_is_not_split_or_truncated_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILES[1])))
    tokenizer.pre_tokenizer.use_regex = False
    expected = tokenizer.encode("one of the tests.").ids
    tokenizer.enable_truncation(2)
    full_text_encoder = Encoder(Vocabulary(".json", tokenizer.to_str().encode()))
    assert not full_text_encoder.cuts_before
    assert (
        full_text_encoder.encode(pa.array(["one of the tests."])).values.tolist()
        == expected
    )


def test_token_counts_flags_long_documents_without_shuffle(spark):
    counts_df = token_counts(spark, data_folder("sf0.001"))
    flags = {(row.n_tokens > 2048, row.over_limit) for row in counts_df.collect()}
    assert flags == {(True, True), (False, False)}
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_corpus_returns_no_rows(spark):
    assert count_tokens(make_corpus_df(spark, []), TOKENIZER_FILES[0]).collect() == []
