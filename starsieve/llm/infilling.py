"""Fill-in-the-middle (FIM) training data: split a text in three and move the middle to the end.

Split points are sampled in tokens or characters but applied as byte offsets. Nearly all characters
are single-byte, so only multibyte ones are indexed, and positions are converted by binary search.
Token positions map to characters the same way. No text is decoded, and no shuffle is needed.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    lit,
    sha2,
    substring_index,
    when,
)

from starsieve.llm import ragged
from starsieve.llm.batches import Columns, select_id_and_text, map_texts
from starsieve.llm.words import to_byte_buffers, from_byte_buffers

PARTS = ("prefix", "middle", "suffix")

_CUT_SCHEMA = (
    "doc_id long, form string, n_units long, prefix_chars long, middle_chars long,"
    " prefix string, middle string, suffix string"
)


@dataclass(frozen=True)
class InfillSettings:
    """Sampling and formatting settings for the FIM transformation.

    A ``token`` is a run of ASCII letters or any other single character. ``percent`` of the texts
    are transformed, and ``suffix_first_percent`` of those put the suffix before the prefix. The
    sentinel markers must not be able to overlap each other or themselves.
    """

    unit: Literal["token", "character"] = "token"
    percent: int = 90
    suffix_first_percent: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"
    seed: int = 1

    def __post_init__(self):
        if self.unit not in ("token", "character"):
            raise ValueError(f"unit must be 'token' or 'character', not {self.unit!r}")
        suffixes = tuple(mark[i:] for mark in self.marks for i in range(1, len(mark)))
        nested = sum(
            mark in other for mark in self.marks for other in self.marks
        ) > len(self.marks)
        if nested or any(mark.startswith(suffixes) for mark in self.marks):
            raise ValueError(f"The marks {self.marks} could overlap")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


class VariableWidthIndex:
    """Converts between unit and cell offsets (e.g. characters and bytes), storing only wide units."""

    def __init__(self, start_cells: np.ndarray, extra_widths: np.ndarray):
        self._excess_before = ragged.offsets(extra_widths)
        self._cells = start_cells
        self._units = start_cells - self._excess_before[:-1]

    def to_cells(self, units: np.ndarray) -> np.ndarray:
        """Return the cell offset at which each unit starts."""
        return units + self._excess_before[np.searchsorted(self._units, units)]

    def to_units(self, cells: np.ndarray) -> np.ndarray:
        """Return the index of the unit that starts at each cell offset."""
        return cells - self._excess_before[np.searchsorted(self._cells, cells)]


def build_character_index(data: np.ndarray) -> VariableWidthIndex:
    """Index the multibyte characters in UTF-8 data, reading each width from the leading byte."""
    starts = np.flatnonzero(data >= 0xC0)
    return VariableWidthIndex(
        starts, 1 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    )


def _build_token_index(
    data: np.ndarray, offsets: np.ndarray, char_index: VariableWidthIndex
) -> VariableWidthIndex:
    """Index the multi-character tokens in a buffer of concatenated texts."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_letter[1:] & is_letter[:-1]
    is_continuation[offsets] = False
    starts, ends = (
        np.flatnonzero(is_continuation[1:] != is_continuation[:-1]).reshape(-1, 2).T
    )
    return VariableWidthIndex(char_index.to_units(starts), ends - starts)


def _cut(texts: pa.Array, hashes: np.ndarray, by_token: bool) -> Columns:
    """Split each text at two hash-derived points; return unit count, two lengths and the parts."""
    data, offsets = to_byte_buffers(texts)
    char_index = build_character_index(data)
    empty = np.zeros(0, int)
    unit_index = (
        _build_token_index(data, offsets, char_index)
        if by_token
        else VariableWidthIndex(empty, empty)
    )
    unit_offsets = unit_index.to_units(char_index.to_units(offsets))
    n_units = np.diff(unit_offsets)
    splits = np.column_stack(
        [np.zeros_like(n_units), np.sort(hashes % (n_units[:, None] + 1))]
    )
    starts = unit_index.to_cells(unit_offsets[:-1, None] + splits)
    parts = from_byte_buffers(data, np.append(char_index.to_cells(starts), len(data)))
    part_indices = np.arange(len(parts)).reshape(-1, len(PARTS)).T
    return (
        n_units,
        *np.diff(starts).T,
        *map(parts.view(pa.large_string()).take, part_indices),
    )


def split_texts(
    documents: DataFrame, settings: InfillSettings = InfillSettings()
) -> DataFrame:
    """Return each row's ``form``, ``n_units``, three parts, and prefix and middle lengths.

    Four values derived from the SHA-256 of ``'<seed>:<doc_id>'`` determine the two split points,
    whether to transform the text, and the part order. The form is ``psm`` or ``spm``, or ``plain``
    if the text is not sampled, is empty, or contains a sentinel and so could not be restored.
    """
    digest = sha2(concat_ws(":", lit(settings.seed), "doc_id"), 256)
    hash_exprs = (
        f"bigint(conv(substr(digest, {8 * i + 1}, 8), 16, 10)) AS h{i}"
        for i in range(4)
    )
    hashed = select_id_and_text(documents).withColumn("digest", digest)
    hashed = hashed.selectExpr("doc_id", "make_valid_utf8(text) AS text", *hash_exprs)
    is_ineligible = greatest(
        col("text") == "", *map(col("text").contains, settings.marks)
    )
    form = (
        when(is_ineligible | (col("h2") % 100 >= settings.percent), "plain")
        .when(col("h3") % 100 < settings.suffix_first_percent, "spm")
        .otherwise("psm")
    )

    def split_batch(batch: pa.RecordBatch) -> Columns:
        hashes = np.column_stack([batch["h0"], batch["h1"]])
        parts = _cut(batch["text"], hashes, by_token=settings.unit == "token")
        return batch["doc_id"], batch["form"], *parts

    return map_texts(
        hashed.withColumn("form", form).drop("h2", "h3"), split_batch, _CUT_SCHEMA
    )


def fill_in_middle(
    documents: DataFrame, settings: InfillSettings = InfillSettings()
) -> DataFrame:
    """Return ``doc_id``, ``form``, ``n_units``, ``prefix_chars``, ``middle_chars`` and ``text``.

    In the output text each part follows its sentinel, and the middle comes last; see `split_texts`.
    A plain text is unchanged and has null lengths. Equal split points produce an empty middle.

    Null texts are treated as empty, long texts are not truncated, and invalid UTF-8 becomes U+FFFD.
    Split points depend only on the id and text, so duplicate rows get identical results; for a null
    id only the seed is hashed. Other columns are ignored, and an empty input returns no rows.
    """
    prefix = concat(lit(settings.prefix_mark), "prefix")
    suffix = concat(lit(settings.suffix_mark), "suffix")
    middle = concat(lit(settings.middle_mark), "middle")
    text = (
        when(col("form") == "psm", concat(prefix, suffix, middle))
        .when(col("form") == "spm", concat(suffix, prefix, middle))
        .otherwise(concat(*PARTS))
    )
    lengths = (
        expr(f"if(form = 'plain', NULL, {part}_chars) {part}_chars")
        for part in PARTS[:2]
    )
    parts = split_texts(documents, settings)
    return parts.select("doc_id", "form", "n_units", *lengths, text.alias("text"))


def restore_text(
    text: Column, form: Column, settings: InfillSettings = InfillSettings()
) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` output of `fill_in_middle`."""

    def extract(start_mark: str, end_mark: str) -> Column:
        return substring_index(substring_index(text, end_mark, 1), start_mark, -1)

    prefix, suffix, middle = settings.marks
    infill = substring_index(text, middle, -1)
    return (
        when(
            form == "psm",
            concat(extract(prefix, suffix), infill, extract(suffix, middle)),
        )
        .when(
            form == "spm",
            concat(extract(prefix, middle), infill, extract(suffix, prefix)),
        )
        .otherwise(text)
    )
