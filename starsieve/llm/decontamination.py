"""Measure and remove overlap between training documents and benchmarks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit

from starsieve.llm.joins import anti_join_documents
from starsieve.llm.phrases import WINDOW_WORDS, find_passages
from starsieve.llm.postings import PositionalIndex, build_index
from starsieve.session import make_scratch_path, stage


def _build_temp_index(documents: DataFrame) -> PositionalIndex:
    return build_index(documents, make_scratch_path(documents.sparkSession, "index"))


def summarize_overlap(index: PositionalIndex, matches: DataFrame) -> DataFrame:
    """Aggregate `find_passages` matches for every indexed document; see `measure_overlap`."""
    doc_keys = ["segment", "ordinal"]
    doc_window = Window.partitionBy(*doc_keys).orderBy("first_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(col("end_word") - greatest("first_word", prev_max_end), lit(0))
    hits = (
        matches.withColumn("new_words", new_words)
        .groupBy(*doc_keys)
        .agg(
            F.sum("new_words").alias("n_hit"), collect_set("item_id").alias("item_ids")
        )
    )
    return index.documents.join(hits, doc_keys, "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "sort_array(coalesce(item_ids, array())) AS item_ids",
    )


def measure_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids`` for every document row.

    ``n_hit`` counts the words covered by any matching benchmark window, each once. ``item_ids``
    lists the distinct ids of the matching items, sorted as strings; see `find_passages`. An item
    with a null id counts towards ``n_hit`` but is not listed. Null and empty texts in either input
    have no words, and windows never span documents. Duplicate rows and null ids are measured like
    any other row. Other columns are ignored. An empty corpus returns no rows, and an empty
    benchmark produces no hits.
    """
    index = _build_temp_index(documents)
    return summarize_overlap(index, find_passages(index, benchmark, window_words, slop))


def locate_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``first_word`` and ``end_word`` for every matching passage.

    See `find_passages` for the matching rules and `measure_overlap` for edge cases.
    """
    passages = find_passages(
        _build_temp_index(documents), benchmark, window_words, slop
    )
    return passages.drop("segment", "ordinal")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns.

    Each row is evaluated on its own text, even if its id is duplicated or null.
    """
    index = _build_temp_index(documents)
    matches = find_passages(index, benchmark, window_words, slop)
    contaminated = index.documents.join(matches, ["segment", "ordinal"], "left_semi")
    return anti_join_documents(
        documents, stage(contaminated.select("doc_id", "text_hash").distinct(), "leaks")
    )
