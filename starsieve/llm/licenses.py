"""Detect licence phrases and modified licence notices by diagonal voting.

Each document's word k-grams are joined to the template k-grams on their hash. A hit votes for its
*diagonal*: the document position minus the template position. An exact copy of a template puts
all its votes on one diagonal, while an inserted or deleted word shifts the remaining votes to an
adjacent one. Bands of nearby diagonals with enough votes are then verified word by word.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from starsieve.llm import ragged
from starsieve.llm.batches import Columns, select_id_and_text, map_texts
from starsieve.llm.joins import BROADCAST_ROWS
from starsieve.llm.license_templates import TEMPLATES, Template
from starsieve.llm.words import PUNCTUATION_TABLE, hash_values, split_words
from starsieve.session import stage
from starsieve.sources.tables import create_small_table

GRAM_WORDS = 3

# Maximum gap between merged diagonals, i.e. the number of words inserted or deleted at one point.
MAX_DRIFT = 6

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_TEMPLATE_COLUMNS = ("template", "label", "template_words", "min_score")
_GRAM_SCHEMA = (
    "template int, label string, template_words int, min_score double,"
    " offset int, gram long, expected string"
)


def _tokenize_and_hash(texts: pa.Array, k: int) -> tuple[pa.Array, pa.Array]:
    """Return the list of words and the list of rolling k-gram hashes for each text."""
    words, n_words = split_words(texts, PUNCTUATION_TABLE)
    encoded = words.dictionary_encode()
    word_hashes = hash_values(encoded.dictionary)[encoded.indices.to_numpy()]
    rolling_hashes = word_hashes
    for shift in range(1, k):
        rolling_hashes = rolling_hashes[:-1] * _MULTIPLIER + word_hashes[shift:]
    word_offsets = ragged.offsets(n_words)
    n_grams = np.maximum(n_words - k + 1, 0)
    grams = rolling_hashes[ragged.concat_ranges(word_offsets[:-1], n_grams)].view(
        np.int64
    )
    return (
        pa.ListArray.from_arrays(word_offsets, words.view(pa.large_string())),
        pa.ListArray.from_arrays(ragged.offsets(n_grams), grams),
    )


def _build_template_grams(templates: Sequence[Template], k: int) -> list[tuple]:
    """Build one `_GRAM_SCHEMA` row for each k-gram of each template."""
    words, grams = _tokenize_and_hash(
        pa.array([t.text for t in templates], pa.string()), k
    )
    rows = []
    for template_id, (template, tokens) in enumerate(zip(templates, words.to_pylist())):
        if len(tokens) < k:
            raise ValueError(f"A template needs at least {k} words: {template.text!r}")
        metadata = template_id, template.label, len(tokens), float(template.min_score)
        hashes = enumerate(grams[template_id].as_py())
        rows += [
            (*metadata, pos, gram, " ".join(tokens[pos : pos + k]))
            for pos, gram in hashes
        ]
    return rows


def _find_gram_hits(
    documents: DataFrame, templates: Sequence[Template], k: int
) -> DataFrame:
    """Stage one row per hit, with the matched words in ``seen``, plus a sentinel per document."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *_tokenize_and_hash(batch["text"], k)

    schema = "doc_id long, words array<string>, grams array<long>"
    texts = map_texts(select_id_and_text(documents), hash_batch, schema)
    texts = texts.withColumn("row", monotonically_increasing_id())
    rows = _build_template_grams(templates, k)
    template_grams = create_small_table(documents.sparkSession, rows, _GRAM_SCHEMA)
    if len(rows) <= BROADCAST_ROWS:
        template_grams = broadcast(template_grams)
    else:
        # Materialise the row ids before the shuffle, or a task retry could change them.
        texts = stage(texts, "words")

    # The appended null produces the sentinel row for the document itself.
    exploded_grams = posexplode(array_append("grams", lit(None).cast("long")))
    grams = texts.select("*", exploded_grams.alias("position", "gram")).select(
        "row",
        "doc_id",
        "position",
        "gram",
        size("words").cast("long").alias("n_words"),
        array_join(F.slice("words", col("position") + 1, k), " ").alias("seen"),
    )
    hits = grams.join(template_grams, "gram", "left").where(
        "template IS NOT NULL OR gram IS NULL"
    )
    return stage(hits.drop("gram"), "hits")


def _runs(
    rows: DataFrame, window: WindowSpec, is_run_start: Column, name: str
) -> DataFrame:
    """Add a run id column that increments within the window wherever ``is_run_start`` holds."""
    flagged = rows.withColumn(name, coalesce(is_run_start, lit(True)).cast("int"))
    return flagged.withColumn(name, F.sum(name).over(window))


def _find_candidate_bands(hits: DataFrame, k: int, max_drift: int) -> DataFrame:
    """Count votes per diagonal, merge nearby ones and keep bands that could reach ``min_score``."""
    vote = struct("offset", "position", expr("seen = expected AS is_true"))
    diagonal = expr("position - offset AS diagonal")
    diagonals = hits.groupBy("row", *_TEMPLATE_COLUMNS, diagonal).agg(
        count("*").alias("n_votes"), collect_list(vote).alias("votes")
    )
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    return (
        _runs(diagonals, window, (gap > max_drift) | expr("min_score >= 1"), "band")
        .groupBy("row", *_TEMPLATE_COLUMNS, "band")
        .agg(
            F.sum("n_votes").alias("n_votes"),
            flatten(collect_list("votes")).alias("votes"),
        )
        .where(col("n_votes") * k / col("template_words") >= col("min_score"))
    )


def _score_bands(bands: DataFrame, k: int) -> DataFrame:
    """Score each band by the template words covered by verified, in-order k-gram matches.

    Insertions are penalised, since a single extra word can name a different licence.
    """

    def make_chain(*values: Column) -> Column:
        names = ("first", "last", "offset", "covered", "inserted")
        return struct(
            *(value.cast("int").alias(name) for name, value in zip(names, values))
        )

    def extend_chain(acc: Column, vote: Column) -> Column:
        doc_advance = vote["position"] - acc["last"]
        advance = least(doc_advance, vote["offset"] - acc["offset"])
        first = coalesce(acc["first"], vote["position"])
        covered = acc["covered"] + least(advance, lit(k))
        inserted = coalesce(acc["inserted"] + doc_advance - advance, lit(0))
        extended = make_chain(
            first, vote["position"], vote["offset"], covered, inserted
        )
        return when(vote["is_true"] & (advance > 0), extended).otherwise(acc)

    empty_chain = make_chain(lit(None), lit(-k), lit(-k), lit(0), lit(None))
    chains = array(aggregate(sort_array("votes"), empty_chain, extend_chain))
    return (
        bands.select("row", *_TEMPLATE_COLUMNS, inline(chains))
        .selectExpr(
            "*",
            "bigint(first) AS first_word",
            f"bigint(last) + {k} AS end_word",
            "covered / (template_words + inserted) AS score",
        )
        .where("score >= min_score")
    )


def _resolve_overlapping_findings(findings: DataFrame) -> DataFrame:
    """Keep the best notice in each overlapping group, since related licences share wording."""
    findings = findings.withColumn("is_phrase", expr("min_score >= 1"))
    window = Window.partitionBy("row", "is_phrase").orderBy(
        "first_word", "template", "end_word"
    )
    max_prev_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = col("is_phrase") | (col("first_word") >= max_prev_end)
    rank_window = Window.partitionBy("row", "is_phrase", "place").orderBy(
        desc("score"), desc("covered"), "template"
    )
    overlap_groups = _runs(findings, window, is_group_start, "place")
    return overlap_groups.withColumn("rank", row_number().over(rank_window)).where(
        "rank = 1"
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = GRAM_WORDS,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``findings`` for every row; only hits are shuffled.

    Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. Each finding has
    ``first_word`` and ``end_word`` (zero-based, end exclusive), ``template`` (an index into
    ``templates``), ``label`` and ``score``: matched words / (template words + inserted words).
    Findings are sorted by position. Every occurrence of a phrase is reported. Among overlapping
    notices only the top score is kept, with ties broken by match length and then template order.

    Null and empty texts have no words or findings, and long texts are not truncated. Duplicate
    rows and null ids are scanned like any other row. Other columns are ignored, and empty input
    returns no rows.
    """
    hits = _find_gram_hits(documents, templates, gram_words)
    votes = (
        hits.where("template IS NOT NULL").drop("doc_id", "n_words").repartition("row")
    )
    findings = _resolve_overlapping_findings(
        _score_bands(_find_candidate_bands(votes, gram_words, max_drift), gram_words)
    )
    finding = struct("first_word", "end_word", "template", "label", "score")
    per_row = findings.groupBy("row").agg(
        sort_array(collect_list(finding)).alias("findings")
    )
    doc_rows = hits.where("template IS NULL").select("row", "doc_id", "n_words")
    return doc_rows.join(per_row, "row", "left").selectExpr(
        "doc_id", "n_words", "coalesce(findings, array()) AS findings"
    )
