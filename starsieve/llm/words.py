"""Vectorized word tokenization of text batches, without creating a Python object per string."""

import re

import numpy as np
import pyarrow as pa
import xxhash

SPACE = ord(" ")
HASH_SEED = 42


def build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# The two tokenization modes: split on whitespace, or on any non-alphanumeric ASCII character.
WHITESPACE_TABLE = build_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TABLE = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View bytes and offsets as an Arrow binary array; the inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts using a table from `build_translation_table`.

    Return the words of all texts in order, and the word count of each text.
    """
    data, offsets = to_byte_buffers(texts)
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = normalized != SPACE
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_start = in_word & after_boundary[:-1]
    word_bytes = normalized[in_word]
    words = from_byte_buffers(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return words, np.diff(np.searchsorted(np.flatnonzero(is_start), offsets))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each binary value, using the same seed as Spark."""
    seeds = [HASH_SEED] * len(values)
    digests = map(xxhash.xxh64_intdigest, values.to_numpy(zero_copy_only=False), seeds)
    return np.fromiter(digests, np.uint64, len(values))
