"""Test text splitting, hashing and batching."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import ngrams, table
from tests.support import bag
from tillbook.llm.execution import batch_by_bytes, with_group_row_number, select_texts
from tillbook.llm.words import WordSpans, shingles

WORDS = st.sampled_from(
    ["a", "a\x00", "é", "x" * 8, "x" * 9, "x" * 32, "x" * 33, " ", "\n"]
)


@given(st.lists(st.lists(WORDS).map("".join), min_size=1), st.integers(1, 3))
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashed = shingles(WordSpans(pa.array(["left out", *texts])[1:]).hashes(), width)
    raw_ngrams = [ngrams(text.split(), width) for text in texts]
    assert hashed.sizes.tolist() == list(map(len, raw_ngrams))
    pairs = set(
        zip(
            hashed.values.tolist(),
            (gram for grams in raw_ngrams for gram in grams),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({gram for _, gram in pairs})
    )


def test_batches_by_byte_size_and_isolates_oversized_text():
    texts = pa.array(["éé", "abc", "", "abc", "x" * 50, "a"])
    assert list(batch_by_bytes(texts, 7)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
        slice(5, 6),
    ]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # These bytes are intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert select_texts(docs_df).first().text == "a�b"


def test_row_numbers_are_contiguous_for_hot_key_with_duplicate_rows(shuffling_spark):
    df = table(
        shuffling_spark,
        "key int, block int",
        [(n % 3 // 2, n // 6) for n in range(300)],
    )
    actual = bag(with_group_row_number(df, "key", ["block"], "slot"), "key", "slot")
    assert actual == {
        (key, n): 1 for key, size in ((0, 200), (1, 100)) for n in range(size)
    }
