"""Byte-level BPE encoding and decoding of Arrow batches, using the ``tokenizers`` library.

A byte-level vocabulary represents each byte as one printable character. Encoding maps bytes to those characters and
applies the merges. Decoding reverses the mapping. Because a token may end in the middle of a UTF-8 character, the bytes
of all tokens are concatenated before they are decoded as text.
"""

import base64
import os
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from spendsieve.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from spendsieve.llm.corpus import temp_column_name, valid_utf8_text
from spendsieve.llm.tasks import make_arrow_udf, cache_per_worker

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
ENCODING_FIELDS = ("token_ids", "token_starts", "token_ends")
# The tokenizers library uses about 1 KB of memory per piece in a single encode call.
PIECES_PER_CALL = 1024
# Approximate capacity, in tokens, of each task's cache of encoded pieces.
REMEMBERED_TOKENS = 1 << 20

# Bytes that map to themselves in a byte-level vocabulary: the printable Latin-1 characters.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Possible UTF-8 lead bytes of a Unicode whitespace character.
WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to a printable character. Non-printable bytes get consecutive code points starting at 256."""
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    return {byte: chr(byte) for byte in PRINTABLE_BYTES} | {
        byte: chr(256 + n) for n, byte in enumerate(unprintable)
    }


def _tokenizer_from_ranks(ranks: Mapping[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer that merges two tokens if their concatenation is in the vocabulary, lowest rank first."""
    byte_map = bytes_to_unicode()
    vocabulary = {
        token.decode("latin-1").translate(byte_map): ranks[token]
        for token in sorted(ranks, key=ranks.get)
    }
    candidate_pairs = (
        (token[:i], token[i:]) for token in vocabulary for i in range(1, len(token))
    )
    merges = [
        (left, right)
        for left, right in candidate_pairs
        if left in vocabulary and right in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _split_at_safe_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries where the pre-tokenizer pattern always splits, regardless of context.

    These are the end of a run of ASCII letters, and the last space or line feed before a non-whitespace character.
    The space starts the next piece, while the line feed becomes its own piece.
    """
    data, offsets = flatten_bytes(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    separators = np.flatnonzero(
        ((data == ord(" ")) | (data == ord("\n"))) & ~is_boundary[1:]
    )
    last_separators = separators[~np.isin(data[separators + 1], WHITESPACE_LEAD_BYTES)]
    is_boundary[last_separators] = is_boundary[
        last_separators[data[last_separators] == ord("\n")] + 1
    ] = True
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class TokenByteTable:
    """Lookup table from token ID to raw bytes, built by inverting the byte-to-Unicode mapping."""

    def __init__(self, vocabulary: Mapping[str, int]):
        unicode_to_byte = {
            ord(character): byte for byte, character in bytes_to_unicode().items()
        }
        self._known = np.array(sorted(vocabulary.values()), np.int32)
        # Reserve one extra ID as a sentinel for all out-of-vocabulary IDs.
        self._unknown = max(vocabulary.values()) + 1
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (self._unknown + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(unicode_to_byte).encode("latin-1")
        self._bytes, self._offsets = flatten_bytes(pa.array(token_bytes))
        self.sizes = np.diff(self._offsets)
        is_lead_byte = (self._bytes & 0xC0) != 0x80
        self._characters_begun = np.diff(
            lengths_to_offsets(is_lead_byte)[self._offsets]
        ).astype(np.int32)
        self._characters_touched = (
            self._characters_begun + ~is_lead_byte[self._offsets[:-1]]
        )

    def tokenizer(self) -> Tokenizer:
        """Build a new tokenizer for this vocabulary. It uses less than half the memory of an unpickled one."""
        token_bytes = to_binary_array(self._bytes, self._offsets).take(self._known)
        return _tokenizer_from_ranks(
            dict(zip(token_bytes.to_pylist(), self._known.tolist()))
        )

    def character_spans(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each token within its text."""
        char_offsets = lengths_to_offsets(self._characters_begun[ids])
        ends = (
            char_offsets[1:] - np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
        ).astype(np.int32)
        return ends - self._characters_touched[ids], ends

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        flat_ids, offsets = flatten_lists(token_ids)
        ids = flat_ids.fill_null(-1).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, byte_offsets = flatten_bytes(
            to_binary_array(self._bytes, self._offsets).take(lookup_ids)
        )
        return to_binary_array(data, byte_offsets[offsets])


class Encoder:
    """Encodes Arrow text arrays into ``ENCODING_FIELDS``, caching recent pieces to avoid repeating BPE merges."""

    def __init__(
        self,
        get_tokenizer: Callable[[], Tokenizer],
        spellings: TokenByteTable,
        with_offsets: bool = True,
    ):
        self._tokenizer = get_tokenizer
        self._spellings = spellings
        self._with_offsets = with_offsets
        self.fields = ENCODING_FIELDS if with_offsets else ENCODING_FIELDS[:1]
        self._forget()

    def _forget(self) -> None:
        self._seen_pieces, self._seen_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Apply BPE merges and return the list of token IDs for each piece."""
        id_batches = [np.zeros(0, np.int32)]
        for start in range(0, len(pieces), PIECES_PER_CALL):
            batch = (
                pieces[start : start + PIECES_PER_CALL]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer().encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._spellings.sizes[ids]), flatten_bytes(pieces)[1]
            ),
        )

    def _numbers(self, pieces: pa.Array) -> pa.Array:
        """Return the cache index of each piece, first encoding and caching any misses."""
        if len(self._seen_ids.values) > REMEMBERED_TOKENS:
            self._forget()
        dict_array = pieces.dictionary_encode()
        # Look up the cached pieces in the batch, so the hash table is built on the smaller side.
        batch_indices = (
            pc.index_in(self._seen_pieces, dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._seen_pieces) + np.arange(
            len(miss_indices)
        )
        uncached_pieces = dict_array.dictionary.take(miss_indices)
        self._seen_pieces = pa.concat_arrays([self._seen_pieces, uncached_pieces])
        self._seen_ids = pa.concat_arrays(
            [self._seen_ids, self._merge(uncached_pieces)]
        )
        return pa.array(cache_indices).take(dict_array.indices)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        pieces, piece_offsets = _split_at_safe_boundaries(texts)
        cache_indices = self._numbers(pieces)
        tokens, offsets = flatten_lists(self._seen_ids.take(cache_indices))
        ids, offsets = tokens.to_numpy(), offsets[piece_offsets]
        columns = (
            (ids, *self._spellings.character_spans(ids, offsets))
            if self._with_offsets
            else (ids,)
        )
        return pa.StructArray.from_arrays(
            [to_list_array(values, offsets) for values in columns], self.fields
        )


class ByteBpe:
    """A byte-level BPE vocabulary built from token ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.tokenizer = _tokenizer_from_ranks(ranks)
        self.spellings = TokenByteTable(self.tokenizer.get_vocab())

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        """Load a file with one Base64 token and its rank per line; defaults to the 50k vocabulary in ``TOKENIZER_DIR``.

        Only the driver reads the file. Executors receive the vocabulary from the driver.
        """
        vocabulary_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        fields = vocabulary_path.read_text().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )


def encode_documents(
    docs: DataFrame, codec: ByteBpe, with_offsets: bool = True
) -> DataFrame:
    """Add ``token_ids`` and, if ``with_offsets`` is set, the character offsets ``token_starts`` and ``token_ends``.

    End offsets are exclusive, and a token containing part of a character spans the whole character. Texts are encoded
    without truncation or special tokens; special-token strings are treated as ordinary text. Null and empty texts
    produce no tokens, and invalid UTF-8 bytes are encoded as U+FFFD. Rows are encoded independently, including
    duplicates, with no shuffle. Empty input produces no rows.
    """
    temp_col = temp_column_name(docs, "encoding")
    encoder = Encoder(
        cache_per_worker(docs.sparkSession, codec.spellings.tokenizer),
        codec.spellings,
        with_offsets,
    )
    encode_udf = make_arrow_udf(
        docs.sparkSession,
        encoder,
        ", ".join(f"{field} array<int>" for field in encoder.fields),
    )
    encoded_df = docs.withColumn(temp_col, encode_udf(valid_utf8_text()))
    return encoded_df.withColumns(
        {field: col(temp_col)[field] for field in encoder.fields}
    ).drop(temp_col)


def decode_documents(encoded_df: DataFrame, codec: ByteBpe) -> DataFrame:
    """Decode ``token_ids``, adding the exact bytes as ``decoded_bytes`` and their UTF-8 text as ``decoded_text``.

    Characters split across tokens are reassembled. If a list starts or ends mid-character, the bytes keep the fragment
    and the text shows U+FFFD. Unknown or null IDs decode to U+FFFD, and a null list decodes to an empty value.
    """
    decode_udf = make_arrow_udf(
        encoded_df.sparkSession, codec.spellings.decode, "binary"
    )
    decoded_df = encoded_df.withColumn("decoded_bytes", decode_udf("token_ids"))
    return decoded_df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )
