"""Dense features for the toxicity classifier, all derived from the text alone."""

from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.words import (
    ALPHANUMERIC,
    RaggedArray,
    WordSpans,
    count_per_text,
    hash_spans,
    is_one_of,
    mix_hashes,
    to_utf8_buffer,
)

# Common English insults and profanity, independent of the training labels.
SEED_LEXICON = (
    "asshole bastard bitch crap cretin disgusting dumb dumbass fuck fucking idiot idiots imbecile"
    " jerk loser losers moron morons pathetic scum scumbag shit stupid trash worthless"
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves du dich dir dein deine euch tu toi ton vous votre"
    " tú usted ustedes vosotros"
)
# Leetspeak characters used to evade filters, and the letters they replace.
DISGUISES = b"013457@$!*"
DISGUISED = b"oieastasiu"

FEATURES = (
    "log_words",
    *(
        f"{kind}_{stat}"
        for kind in ("word", "stem")
        for stat in ("mean", "strong", "peak")
    ),
    "seed_density",
    "second_person_density",
    "insults_near_second_person",
    "capitals_rate",
    "exclamation_rate",
    "symbol_rate",
    "disguised_word_rate",
    "disguised_insult_rate",
    "stretched_letter_rate",
)

_STEM_BYTES = 6
_PROXIMITY_WINDOW = 5
_STRONG_WEIGHT = 0.25
_LETTERS = ascii_lowercase.encode()
_DEOBFUSCATION_TABLE = bytes.maketrans(DISGUISES, DISGUISED)


class Lexicon(NamedTuple):
    """Sorted word and stem hashes, each with a toxicity weight between 0 and 1."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Return the weight of each term, or zero if it is not in the lexicon."""
        if not len(self.terms):
            return np.zeros(len(terms))
        indices = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[indices] == terms, self.weights[indices], 0.0)


class Terms:
    """Lowercased word and stem hashes for a batch of texts, with leetspeak between letters decoded."""

    def __init__(self, texts: pa.Array):
        lowercased, bounds = to_utf8_buffer(pc.utf8_lower(texts))
        is_letter = is_one_of(lowercased, _LETTERS)
        is_between_letters = np.zeros(len(lowercased) + 1, bool)
        is_between_letters[1:-2] = is_letter[:-2] & is_letter[2:]
        is_between_letters[bounds] = is_between_letters[bounds - 1] = False
        leet_positions = np.flatnonzero(
            is_between_letters[:-1] & is_one_of(lowercased, DISGUISES)
        )
        normalized = np.frombuffer(lowercased, np.uint8).copy()
        normalized[leet_positions] = list(
            bytes(normalized[leet_positions]).translate(_DEOBFUSCATION_TABLE)
        )

        buffers = pa.py_buffer(bounds), pa.py_buffer(normalized)
        spans = WordSpans(
            pa.LargeStringArray.from_buffers(len(texts), *buffers), ALPHANUMERIC
        )
        stem_ends = np.minimum(spans.ends, spans.starts + _STEM_BYTES)
        self.words: RaggedArray = spans.hashes()
        self.stems = mix_hashes(hash_spans(spans.data, spans.starts, stem_ends))

        inserted_newlines = np.searchsorted(bounds, leet_positions, "right") - 1
        self.is_disguised = np.zeros(len(self.stems), bool)
        self.is_disguised[
            np.searchsorted(spans.starts, leet_positions + inserted_newlines) - 1
        ] = True
        is_between_letters[1:-2] &= (normalized[1:-1] == normalized[:-2]) & (
            normalized[1:-1] == normalized[2:]
        )
        self.stretched_letters = count_per_text(is_between_letters, bounds)


_SEED_HASHES = Terms(pa.array([SEED_LEXICON])).words.values
_PRONOUN_HASHES = Terms(pa.array([SECOND_PERSON])).words.values


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of `FEATURES` per text. An empty text produces all zeros."""
    terms, (data, bounds) = Terms(texts), to_utf8_buffer(texts)
    words = terms.words
    word_counts = np.maximum(words.sizes, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(values)
        return (
            np.bincount(words.owners[nonzero], values[nonzero], len(texts))
            / word_counts
        )

    def compute_byte_rate(characters: bytes) -> np.ndarray:
        return count_per_text(is_one_of(data, characters), bounds) / np.maximum(
            np.diff(bounds), 1
        )

    is_seed = np.isin(words.values, _SEED_HASHES)
    is_pronoun = np.isin(words.values, _PRONOUN_HASHES)
    columns, is_insult = {}, is_seed
    for kind, hashes in (("word", words.values), ("stem", terms.stems)):
        weights = lexicon.weigh(hashes)
        max_weights = np.zeros(len(texts))
        matches = np.flatnonzero(weights)
        np.maximum.at(max_weights, words.owners[matches], weights[matches])
        columns[f"{kind}_mean"] = average_over_words(weights)
        columns[f"{kind}_strong"] = average_over_words(weights >= _STRONG_WEIGHT)
        columns[f"{kind}_peak"] = max_weights
        is_insult = is_insult | (weights >= _STRONG_WEIGHT)
    columns |= {
        "log_words": np.log1p(words.sizes),
        "seed_density": average_over_words(is_seed),
        "second_person_density": average_over_words(is_pronoun),
        "insults_near_second_person": average_over_words(
            _has_nearby_word(words, is_insult, is_pronoun)
        ),
        "capitals_rate": compute_byte_rate(_LETTERS.upper()),
        "exclamation_rate": compute_byte_rate(b"!?"),
        "symbol_rate": compute_byte_rate(b"#$%&*@"),
        "disguised_word_rate": average_over_words(terms.is_disguised),
        "disguised_insult_rate": average_over_words(terms.is_disguised & is_insult),
        "stretched_letter_rate": terms.stretched_letters / word_counts,
    }
    return np.column_stack([columns[name] for name in FEATURES])


def _has_nearby_word(
    words: RaggedArray, is_anchor: np.ndarray, is_target: np.ndarray
) -> np.ndarray:
    """Flag anchor words that have a target word within the proximity window in the same text."""
    anchors = np.flatnonzero(is_anchor)
    targets = np.flatnonzero(is_target)
    start = np.maximum(
        anchors - _PROXIMITY_WINDOW, words.offsets[words.owners[anchors]]
    )
    end = np.minimum(
        anchors + _PROXIMITY_WINDOW + 1, words.offsets[words.owners[anchors] + 1]
    )
    is_near = np.zeros(len(is_anchor), bool)
    is_near[anchors] = np.searchsorted(targets, end) > np.searchsorted(targets, start)
    return is_near
