"""Token counts and token ids that exactly match a tokenizer's output for the full text.

Texts are split into segments at safe boundaries, which no token crosses. This limits the input
size of each tokenizer call regardless of text length. Most segments are single words and repeat
often, so each Python worker encodes the common ones once and caches the result.
"""

import os
from array import array
from collections.abc import Callable, Iterator
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from starsieve.llm import ragged
from starsieve.llm.batches import Columns, select_id_and_text, map_texts
from starsieve.llm.words import SPACE, to_byte_buffers, from_byte_buffers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

BATCH_BYTES = 4 * 2**20
BYTES_PER_CALL = 2**16

# Maximum segment count and segment length for each worker's token id cache (about 100 MB).
REMEMBERED_PARTS = 650_000
MAX_CACHED_LENGTH = 32

# Sets of delimiters to split before, in order of preference. A tokenizer uses the first set that
# preserves the token ids of both the synthetic probe text and every token in its vocabulary.
SPLIT_DELIMITER_SETS = (b" \n.,", b" ", b"")
PROBE_TEXT = (
    " It's 12 345.6 o'clock,  no.\nOh, a.b,c...\n\n\nisn't it ?\n\n"
    " Ça va\xa0.  a \u0301b 日本 語\t x  \n y "
)

# Non-ASCII whitespace, plus the SentencePiece space marker.
_WIDE_SPACES = [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "▁"]
_WIDE_SPACE_ENDINGS = [int.from_bytes(space.encode()[-2:]) for space in _WIDE_SPACES]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def find_safe_boundaries(
    data: np.ndarray, offsets: np.ndarray, delimiters: bytes
) -> np.ndarray:
    """Return the offsets of all text boundaries and of the safe split points within each text.

    Each split point comes just before one of ``delimiters``. A whitespace delimiter must follow a
    visible character, and a punctuation delimiter must follow an ASCII letter.
    """
    is_delimiter = data.tobytes().translate(
        bytes(byte in delimiters for byte in range(256))
    )
    positions = np.flatnonzero(np.frombuffer(is_delimiter, bool)[1:]) + 1
    prev_byte = data[positions - 1]
    prev_pair = data[positions - 2].astype(np.uint16) << 8 | prev_byte
    after_visible = (prev_byte > SPACE) & ~np.isin(
        prev_pair, _WIDE_SPACE_ENDINGS, kind="table"
    )
    after_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        data[positions] > SPACE, after_letter, after_visible
    )
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes Arrow arrays of texts with a ``tokenizers`` or ``sentencepiece`` vocabulary.

    It adds no special tokens, and never truncates or pads.
    """

    def __init__(self, definition: bytes, is_sentencepiece: bool):
        self._known: dict[bytes, bytes] = {}
        # SentencePiece prepends a space to its input, so a segment's leading space must be removed.
        self._supplies_space = is_sentencepiece
        load = _load_sentencepiece if is_sentencepiece else _load_tokenizer
        self._encode, token_texts = load(definition)
        for delimiters in SPLIT_DELIMITER_SETS:
            self.cuts_before = delimiters
            if self._is_faithful(token_texts):
                break
            self._known.clear()

    def _is_faithful(self, token_texts: list[str]) -> bool:
        """Return whether splitting preserves the ids of `PROBE_TEXT` and any tokens it divides."""
        data, offsets = to_byte_buffers(
            pa.array([f"{token}x" for token in token_texts])
        )
        n_segments = np.diff(
            np.searchsorted(
                find_safe_boundaries(data, offsets, self.cuts_before), offsets
            )
        )
        probe = " ".join(
            [PROBE_TEXT, *compress(token_texts, n_segments > 1), PROBE_TEXT]
        )
        return self.ids(pa.array([probe]))[0].tolist() == self._encode([probe])[0]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        segments, text_offsets = self._cut(texts)
        counts = [
            _token_counts(ids)[indices] for ids, indices in self._encoded(segments)
        ]
        return _sum_counts_per_text(counts, text_offsets)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        segments, text_offsets = self._cut(texts)
        encoded = [ids.take(indices) for ids, indices in self._encoded(segments)]
        flat_ids = np.frombuffer(
            b"".join(to_byte_buffers(ids)[0] for ids in encoded), np.uint32
        )
        return flat_ids, _sum_counts_per_text(
            [_token_counts(ids) for ids in encoded], text_offsets
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return all segments with the offsets of each text's segments."""
        data, offsets = to_byte_buffers(texts)
        if not self.cuts_before:
            return from_byte_buffers(data, offsets), np.arange(len(offsets))
        if self._supplies_space:
            data = np.insert(data, offsets[:-1], SPACE)
            offsets = offsets + np.arange(len(offsets))
        boundaries = find_safe_boundaries(data, offsets, self.cuts_before)
        return from_byte_buffers(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encoded(self, segments: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield, per batch, token ids of distinct segments and each segment's index into them."""
        for batch in ragged.batch_slices(
            np.diff(to_byte_buffers(segments)[1]), 2 * BATCH_BYTES
        ):
            dict_array = segments[batch].dictionary_encode()
            distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
            ids = np.fromiter(map(self._known.get, distinct), object, len(distinct))
            cache_misses = np.flatnonzero(np.equal(ids, None))
            lengths = np.diff(to_byte_buffers(dict_array.dictionary)[1])[cache_misses]
            for chunk in ragged.batch_slices(lengths, BYTES_PER_CALL):
                ids[cache_misses[chunk]] = self._learn(distinct[cache_misses[chunk]])
            yield pa.array(ids, pa.large_binary()), dict_array.indices.to_numpy()

    def _learn(self, segments: np.ndarray) -> np.ndarray:
        start = 1 if self.cuts_before and self._supplies_space else 0
        id_lists = self._encode(
            [segment[start:].decode(errors="replace") for segment in segments]
        )
        packed = np.fromiter(
            (array("I", ids).tobytes() for ids in id_lists), object, len(segments)
        )
        if len(self._known) < REMEMBERED_PARTS:
            entries = zip(segments, packed)
            self._known.update(
                entry for entry in entries if len(entry[0]) <= MAX_CACHED_LENGTH
            )
        return packed


def _token_counts(encoded: pa.Array) -> np.ndarray:
    return np.diff(to_byte_buffers(encoded)[1]) // 4


def _sum_counts_per_text(
    counts: list[np.ndarray], text_offsets: np.ndarray
) -> np.ndarray:
    return np.diff(
        ragged.offsets(np.concatenate([np.zeros(0, int), *counts]))[text_offsets]
    )


def _load_tokenizer(definition: bytes) -> tuple[Callable, list[str]]:
    """Load a ``tokenizers`` model and return a batch encode function and each token's text."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(definition)
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids for enc in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    # Added tokens may strip adjacent whitespace, so probe them with surrounding spaces.
    added = [
        f"a {token.content} a" for token in model.get_added_tokens_decoder().values()
    ]
    return (
        encode,
        model.decode_batch([[i] for i in range(model.get_vocab_size())]) + added,
    )


def _load_sentencepiece(definition: bytes) -> tuple[Callable, list[str]]:
    """Load a SentencePiece model and return a batch encode function and each token's text."""
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    token_texts = [
        token.replace("▁", " ") for token in model.id_to_piece(list(range(len(model))))
    ]
    return lambda texts: model.encode(texts, num_threads=1), token_texts


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a ``.json`` or ``.model`` vocabulary and return an `Encoder` getter for tasks.

    Python workers reuse broadcast values across tasks, so the loaded encoder is cached there too.
    """
    broadcast = spark.sparkContext.broadcast({"definition": Path(path).read_bytes()})

    def get_encoder() -> Encoder:
        cache = broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(cache["definition"], path.endswith(".model"))
        return cache["encoder"]

    return get_encoder


def count_tokens(
    documents: DataFrame, vocab_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every document, without a shuffle.

    Tasks encode about ``batch_bytes`` of text at a time and return only the counts. Null and empty
    texts have no tokens, and long texts are not truncated. Each row is counted independently,
    regardless of its id. Other columns are ignored, and empty input returns no rows.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, vocab_path)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"]
        return (
            batch["doc_id"],
            np.diff(to_byte_buffers(texts)[1]),
            get_encoder().counts(texts),
        )

    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_texts(select_id_and_text(documents), count_batch, schema, batch_bytes)
