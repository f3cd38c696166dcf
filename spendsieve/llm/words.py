"""Tokenization and feature hashing for words and character n-grams. Each distinct word is processed once per batch."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendsieve.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    wrapping_sums,
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``ids[offsets[i]:offsets[i + 1]]`` holds the ``vocabulary`` indices of text ``i``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no tokens."""
    tokens, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[offsets],
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing the hashes of its (position, byte) pairs."""
    data, offsets = flatten_bytes(vocabulary)
    positional_codes = (concat_ranges(1, np.diff(offsets)) * 256 + data).view(np.uint64)
    return mix64(wrapping_sums(mix64(positional_codes * GOLDEN_GAMMA), offsets))


def _encode_characters(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's UTF-8 bytes packed into an integer, and the index of its parent string."""
    data, offsets = flatten_bytes(strings)
    is_lead_byte = (data & 0xC0) != 0x80
    char_starts = np.flatnonzero(is_lead_byte)
    packed_bytes = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    )
    widths = np.minimum(np.diff(char_starts, append=len(data)), 4)
    codes = packed_bytes[char_starts] & ((1 << 8 * widths) - 1)
    return codes.view(np.uint64), lengths_to_parent_indices(
        np.diff(lengths_to_offsets(is_lead_byte)[offsets])
    )


def character_ngrams(
    vocabulary: pa.Array, sizes: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their word ids for each size. Words are padded with a space on both sides."""
    codes, word_ids = _encode_characters(
        pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    )
    codes = mix64(codes)
    ngram_hashes = codes
    for size in range(2, sizes.stop):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + codes[size - 1 :]
        if size in sizes:
            is_within_word = word_ids[: len(ngram_hashes)] == word_ids[size - 1 :]
            yield ngram_hashes[is_within_word], word_ids[size - 1 :][is_within_word]


def to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in ``[0, 2 ** bits)``."""
    return (hashes >> (64 - bits)).view(np.int64)
