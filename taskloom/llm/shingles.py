"""Hashing of word shingles (n-grams)."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from taskloom.llm.batches import sizes_to_offsets, concat_ranges, splitmix64

# Punctuation that is trimmed from both ends of a word.
TRIM_CHARS = string.punctuation + "¡«»¿–—‘’‚“”„…"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shingles:
    """Ordered shingles for a batch of texts: their hashes, their character counts, and each text's offsets."""

    hashes: np.ndarray
    characters: np.ndarray
    bounds: np.ndarray


def shingle_texts(texts: pa.Array, width: int) -> Shingles:
    """Hash every n-gram of ``width`` words. A shorter text yields one shingle, and a text with no words yields none.

    Words are split on whitespace, case-folded and trimmed of punctuation. Punctuation-only tokens are dropped.
    """
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    vocabulary = [
        token.casefold().strip(TRIM_CHARS) for token in tokens.dictionary.to_pylist()
    ]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, vocabulary)),
        np.uint64,
        len(vocabulary),
    )
    word_lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))

    is_word = word_lengths[tokens.indices.to_numpy()] > 0
    word_ids = tokens.indices.to_numpy()[is_word]
    word_offsets = sizes_to_offsets(is_word)[
        sizes_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))

    # Pad each text with empty words so that a short text still fills one shingle.
    padded_ids = np.insert(
        word_ids, np.repeat(word_offsets[1:], width - 1), len(vocabulary)
    )
    padded_hashes = np.append(word_hashes, np.uint64(0))[padded_ids]
    padded_lengths = np.append(word_lengths, 0)[padded_ids]
    rolling_hashes = padded_hashes.copy()
    for shift in range(1, width):
        rolling_hashes[:-shift] *= _HASH_MULTIPLIER
        rolling_hashes[:-shift] += padded_hashes[shift:]
    text_starts = word_offsets[:-1] + np.arange(len(texts)) * (width - 1)
    starts = concat_ranges(text_starts, text_starts + shingle_counts)
    char_offsets = sizes_to_offsets(padded_lengths)
    return Shingles(
        splitmix64(rolling_hashes[starts]),
        char_offsets[starts + width] - char_offsets[starts],
        sizes_to_offsets(shingle_counts),
    )


def weighted_intersection(
    left: np.ndarray,
    left_weights: np.ndarray,
    right: np.ndarray,
    right_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each shingle present in both arrays. Neither array may contain duplicates."""
    _, left_indices, right_indices = np.intersect1d(
        left, right, assume_unique=True, return_indices=True
    )
    return float(
        np.minimum(left_weights[left_indices], right_weights[right_indices]).sum(
            dtype=np.float64
        )
    )
