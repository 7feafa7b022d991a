"""Compute token counts and ids that match the tokenizer library's output on whole texts.

Texts are split at boundaries that no token crosses, which bounds the tokenizer's memory use on
long texts. Since most segments repeat, each distinct segment is encoded once and cached.
"""

import os
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillbook.llm.execution import batch_by_bytes, apply_text_udf, sanitize_text
from tillbook.llm.words import (
    RaggedArray,
    hash_spans,
    is_one_of,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_buffer,
)

ID_TYPE = np.dtype("<u4")
ENCODING_BATCH_BYTES = 2 * 2**20

_LIBRARY_BATCH_BYTES = 2**11
_MEMORY_BYTES = 48 * 2**20
_SEGMENT_SEPARATOR = " ~"
_SPACE_PREFIXED_WORD = re.compile(r" [^\s~\u2581]+")
# Control characters and space. Other whitespace starts with one of four lead bytes in UTF-8, and
# U+2581, which sentencepiece treats as a space, ends with 0x81.
_WHITESPACE_START_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_WHITESPACE_END_BYTES = bytes(range(0x21)) + b"\x81"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_PROBE_TEXT = (
    "It's one of  1,024 tests.\n\n New York, a.b.\nc\nd (naïve) , é \u0301x ΟΔΟΣ.Α 日本 語"
    " 1\t2\t\tx;\r\ny   z \r\n\r\nend.. "
)


class Vocabulary(NamedTuple):
    """The content of a tokenizer file: `.json` for tokenizers, `.model` for sentencepiece."""

    suffix: str
    content: bytes


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, UTF-8 `n_bytes` and `n_tokens` per row. Only counts leave the Python worker.

    No BOS/EOS tokens, truncation or padding are applied. Null or empty text has zero tokens.
    Every row is counted, including duplicates and rows with a null id.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder_for(vocabulary.value).lengths(texts))

    return docs.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        apply_text_udf(
            docs.sparkSession, count_batch_tokens, "long", ENCODING_BATCH_BYTES
        ).alias("n_tokens"),
    )


def broadcast_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a tokenizer file. Relative paths are resolved against `$TOKENIZER_DIR`."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    if path.suffix not in (".json", ".model"):
        raise ValueError(
            f"{path} is neither a tokenizers .json nor a sentencepiece .model"
        )
    return spark.sparkContext.broadcast(Vocabulary(path.suffix, path.read_bytes()))


class _SegmentCache(NamedTuple):
    """Sorted 64-bit segment hashes, with the start and length of each segment's tokens in `ids`."""

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray

    def lacks(self, hashes: np.ndarray) -> np.ndarray:
        return self.hashes.searchsorted(hashes) == self.hashes.searchsorted(
            hashes, "right"
        )

    def extended(self, hashes: np.ndarray, encoded: list[bytes]) -> Self:
        sizes = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
        )
        positions = self.hashes.searchsorted(hashes)
        return _SegmentCache(
            np.insert(self.hashes, positions, hashes),
            np.insert(
                self.starts, positions, len(self.ids) + sizes_to_offsets(sizes)[:-1]
            ),
            np.insert(self.sizes, positions, sizes),
            np.append(self.ids, np.frombuffer(b"".join(encoded), ID_TYPE)),
        )


class Encoder:
    """Encodes batches of texts segment by segment.

    Texts are split at the unambiguous start of a whitespace run, and between a letter and a period
    or comma. These split points are used only if they leave the tokenization of a probe text
    unchanged. If even splitting at spaces is unsafe, texts are encoded whole.
    """

    def __init__(self, vocabulary: Vocabulary):
        backend_cls = (
            _SentencePieceBackend
            if vocabulary.suffix == ".model"
            else _HuggingFaceBackend
        )
        self._library = backend_cls(vocabulary.content)
        self.cuts_before = next(filter(self._is_safe, (b" \t\r\n.,", b" ", b"")))
        self._known = _SegmentCache(
            *(np.empty(0, dtype) for dtype in ("u8", "i4", "i4", ID_TYPE))
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, cache = self._look_up(texts)
        return np.diff(sizes_to_offsets(cache.sizes[segments.values])[segments.offsets])

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        segments, cache = self._look_up(texts)
        sizes = cache.sizes[segments.values]
        token_ids = cache.ids[concat_ranges(cache.starts[segments.values], sizes)]
        return RaggedArray(token_ids, sizes_to_offsets(sizes)[segments.offsets])

    def _is_safe(self, delimiters: bytes) -> bool:
        segments = _split_segments(
            pa.array([_PROBE_TEXT]), self._library.prefix, delimiters
        )[0].to_pylist()
        segment_units = [
            unit for segment in segments for unit in self._library.units(segment)
        ]
        return segment_units == self._library.units("".join(segments))

    def _look_up(self, texts: pa.Array) -> tuple[RaggedArray, _SegmentCache]:
        """Return each text's cache indices and the updated cache, retained if within the size limit."""
        segments, offsets = _split_segments(
            texts, self._library.prefix, self.cuts_before
        )
        data, bounds = to_utf8_buffer(segments)
        hashes, inverse = np.unique(
            hash_spans(data, bounds[:-1], bounds[1:]), return_inverse=True
        )
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        is_cache_miss = self._known.lacks(hashes)
        uncached = segments.take(unique_indices[is_cache_miss])
        encoded = []
        for batch_slice in batch_by_bytes(uncached, _LIBRARY_BATCH_BYTES):
            batch = uncached[batch_slice].to_numpy(zero_copy_only=False).tolist()
            encoded += map(self._encode_each(batch).get, batch)
        cache = self._known.extended(hashes[is_cache_miss], encoded)
        if sum(column.nbytes for column in cache) <= _MEMORY_BYTES:
            self._known = cache
        return RaggedArray(cache.hashes.searchsorted(hashes)[inverse], offsets), cache

    def _encode_each(self, segments: list[str]) -> dict[str, bytes]:
        """Map each distinct segment to its token ids, packed as bytes.

        The overhead of a library call is as high as the cost of encoding a word, so segments with
        safe boundaries at both ends are joined, encoded together and split on a separator token.
        """
        encoded: dict[str, bytes] = {}
        words = (
            list(filter(_SPACE_PREFIXED_WORD.fullmatch, segments))
            if self.cuts_before
            else []
        )
        joined_ids, separator_ids = self._library.encode(
            [_SEGMENT_SEPARATOR.join([*words, ""]), _SEGMENT_SEPARATOR]
        )
        if len(separator_ids) == 1 and len(
            ends := np.flatnonzero(joined_ids == separator_ids[0])
        ) == len(words):
            data = joined_ids.tobytes()
            offsets = (np.append(0, ends + 1) * ID_TYPE.itemsize).tolist()
            word_ids = (
                data[start : end - ID_TYPE.itemsize] for start, end in pairwise(offsets)
            )
            encoded.update(zip(words, word_ids, strict=True))
        remaining = [segment for segment in segments if segment not in encoded]
        remaining_ids = map(np.ndarray.tobytes, self._library.encode(remaining))
        return encoded | dict(zip(remaining, remaining_ids, strict=True))


class _HuggingFaceBackend:
    prefix = ""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]

    def units(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into units that are encoded independently."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [text]
            if pre_tokenizer is None
            else [unit for unit, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class _SentencePieceBackend:
    # SentencePiece prepends a space to its input, which replaces the segment's leading space.
    prefix = " "

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.units(text), ID_TYPE) for text in texts]

    def units(self, text: str) -> list[int]:
        return self._processor.encode(text.removeprefix(self.prefix))


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the per-process encoder, whose segment cache is reused across tasks."""
    return Encoder(vocabulary)


def _split_segments(
    texts: pa.Array, prefix: str, delimiters: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Prefix texts and split before `delimiters` where safe; return segments and per-text offsets."""
    empty_scalar = pa.scalar("", texts.type)
    prefix_scalar = pa.scalar(prefix, texts.type)
    data, bounds = to_utf8_buffer(
        pc.binary_join_element_wise(empty_scalar, texts, prefix_scalar)
    )
    byte_values = np.frombuffer(data, np.uint8)
    candidates = np.flatnonzero(is_one_of(data, delimiters)[1:-1]) + 1
    prev_bytes = bytes(byte_values[candidates - 1])
    next_bytes = bytes(byte_values[candidates + 1])
    is_isolated = ~is_one_of(prev_bytes, _WHITESPACE_END_BYTES) & ~is_one_of(
        next_bytes, _WHITESPACE_START_BYTES
    )
    follows_letter = is_one_of(prev_bytes, ascii_letters.encode())
    starts_whitespace = is_isolated | is_one_of(prev_bytes, _VISIBLE_ASCII)
    is_safe = np.where(
        byte_values[candidates] <= ord(" "), starts_whitespace, follows_letter
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[candidates[is_safe]] = True
    # A trailing space in its own segment would be mistaken for the prefix of an empty text.
    is_split_point[bounds - 1] = False
    is_split_point[bounds] = True
    split_points = np.flatnonzero(is_split_point)
    buffers = pa.py_buffer(split_points), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(
        len(split_points) - 1, *buffers
    ), split_points.searchsorted(bounds)
