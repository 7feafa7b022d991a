"""Words and shingles of a batch of texts, as flat numpy arrays of 64-bit hashes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5

# Lookup tables marking which byte values are part of a word. Non-ASCII bytes always are.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_VECTORIZED_BYTES = 32
POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class RaggedArray:
    """One list of values per text, stored flat: list i is `values[offsets[i]:offsets[i+1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.offsets[text] : self.offsets[text + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


class WordSpans:
    """Byte spans of the words in `data`, a buffer of concatenated, newline-terminated texts.

    Text i starts at byte `bounds[i]` and at word `offsets[i]`. Texts must not be null.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NON_SPACE):
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        self.data, self.bounds = to_utf8_buffer(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        is_word_byte = np.frombuffer(self.data.translate(alphabet), bool)
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.bounds)

    def hashes(self) -> RaggedArray:
        """Return a hash of each word that is stable across batches and processes."""
        return RaggedArray(hash_spans(self.data, self.starts, self.ends), self.offsets)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    large_strings = texts.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_strings) + 1, 8 * large_strings.offset
    )
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def extend_rolling_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each polynomial rolling hash by one hashed element."""
    return hashes * _GOLDEN_RATIO_64 + next_hashes


def hash_multipliers(count: int) -> np.ndarray:
    """Return `count` odd multipliers, each defining a pseudorandom permutation of 64-bit hashes."""
    return mix_hashes(np.arange(count)) | np.uint64(1)


def ranks_with_positions(hashes: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """Permute hashes and pack their indices into the low bits, so a min also gives the argmin."""
    return (hashes * multiplier) & ~POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]`. Short spans use a vectorized path, eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _GOLDEN_RATIO_64
    pending = slice(None)
    for offset in range(0, _VECTORIZED_BYTES, 8):
        byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        chunk = uint64_view[starts[pending] + offset] & byte_masks
        hashes[pending] = mix_hashes(hashes[pending] ^ chunk)
        pending = np.flatnonzero(lengths > offset + 8)
    long_spans = zip(starts[pending].tolist(), ends[pending].tolist(), strict=True)
    hashes[pending] = [xxh3_64_intdigest(data[start:end]) for start, end in long_spans]
    return hashes


def shingles(words: RaggedArray, width: int, pad: bool = False) -> RaggedArray:
    """Hash each sliding window of `width` words. A shorter text has no shingles, or one if padded."""
    if pad:
        pad_sizes = np.maximum(width - words.sizes, 0)
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
        words = RaggedArray(padded, sizes_to_offsets(words.sizes + pad_sizes))
    num_windows = max(len(words.values) - width + 1, 0)
    rolling_hashes = words.values[:num_windows]
    for step in range(1, width):
        rolling_hashes = extend_rolling_hashes(
            rolling_hashes, words.values[step : step + num_windows]
        )
    sizes = np.maximum(words.sizes - width + 1, 0)
    return RaggedArray(
        mix_hashes(rolling_hashes[concat_ranges(words.offsets[:-1], sizes)]),
        sizes_to_offsets(sizes),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in `mask` between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def is_one_of(data: bytes, characters: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `characters`."""
    return np.frombuffer(
        data.translate(bytes(byte in characters for byte in range(256))), bool
    )
