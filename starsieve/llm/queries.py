"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains ``<table>.parquet`` for ``documents``, ``labels``, ``benchmark``,
``embeddings`` and ``pages``. Each query processes its full table and reduces large outputs, such as
token ids and spans, to digests that are easy to compare between runs. Vocabularies are loaded from
``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    transform,
)

from starsieve.llm import permutations
from starsieve.llm.batches import text_or_empty
from starsieve.llm.decontamination import locate_overlap, measure_overlap
from starsieve.llm.extraction import extract_main_text
from starsieve.llm.infilling import fill_in_middle, restore_text
from starsieve.llm.license_templates import BASE_PHRASES, TEMPLATES
from starsieve.llm.licenses import scan_licenses
from starsieve.llm.neighbours import nearest_neighbours
from starsieve.llm.packing import chunk_documents, place_pieces
from starsieve.llm.pii import find_personal_data, redact_personal_data
from starsieve.llm.sharding import plan_shards, to_sized_records
from starsieve.llm.simhash import group_near_duplicates
from starsieve.llm.tokens import count_tokens, tokenizer_path
from starsieve.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from starsieve.llm.vectors import exact_deviation, is_finite
from starsieve.llm.whitening import fit_whitening, whiten_embeddings
from starsieve.session import make_scratch_path, stage
from starsieve.sources.tables import read_repartitioned, read_table

CONTEXT_TOKENS = 2048
COUNTING_VOCABULARY = "word_bpe_49k.json"
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SHARDS = 16
PROXIMITY_WORDS = 3
WHITENED_COMPONENTS = 16
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
QUERY_ID_MODULUS = 100
BASE_KINDS = ("email", "ip", "card", "phone")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return read_repartitioned(spark, f"{data_dir}/documents.parquet", "doc_id")


def is_held_out() -> Column:
    """Flag the third of document ids that are held out from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train on the documents that have a label in ``data_dir`` and are not held out."""
    return train_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out())
    )


def build_packing_layout(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """Pack documents and return each chunk's position, checksum and, optionally, token ``ids``."""
    vocabulary_path = tokenizer_path(PACKING_VOCABULARY)
    chunks = chunk_documents(
        documents, vocabulary_path, END_OF_DOCUMENT, CONTEXT_TOKENS
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    if with_ids:
        packed = place_pieces(chunks, CONTEXT_TOKENS)
        return packed.withColumn("ids_crc32", crc32("ids")).select(*columns, "ids")
    packed = place_pieces(chunks, CONTEXT_TOKENS, digest=crc32)
    return packed.withColumnRenamed("ids", "ids_crc32").select(*columns)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(COUNTING_VOCABULARY)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model and score each document."""
    documents = read_documents(spark, data_dir)
    scores = score_toxicity(documents, fit_toxicity_model(spark, documents, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using SimHash."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and a count for each of the `BASE_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII and secrets replaced by placeholders."""
    return redact_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_layout(read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(
        read_repartitioned(spark, f"{data_dir}/pages.parquet", "page_id")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return measure_overlap(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def benchmark_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages that match benchmark item windows with up to three intervening words."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return locate_overlap(
        read_documents(spark, data_dir), benchmark, slop=PROXIMITY_WORDS
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 size-balanced shards."""
    checksum = crc32(text_or_empty()).alias("text_crc32")
    records = stage(
        to_sized_records(read_table(spark, data_dir, "documents"), checksum), "sizes"
    )
    assignments = plan_shards(records, SHARDS).place(records)
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, and where the base phrases occur."""

    def format_labels(findings: Column) -> Column:
        return array_join(sort_array(array_distinct(findings["label"])), ",")

    base_indices = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_findings = F.filter(
        "findings", lambda finding: finding["template"].isin(base_indices)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["first_word"]).alias("first_word"),
        array_max(base_findings["first_word"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(col("findings")).alias("labels"),
        coalesce(array_max("findings.score"), lit(0.0)).alias("score"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to an integer grid and project them onto the top whitened components.

    The model is fitted on deduplicated grid points. ``deviation`` is the exact squared distance
    from their mean, multiplied by their count squared, and is null if it overflows a long. Vectors
    with a grid coordinate that would overflow are excluded.
    """
    embeddings = read_repartitioned(spark, f"{data_dir}/embeddings.parquet", "vec_id")
    scaled = f"{GRID_STEPS} * double(c)"
    quantized = f"if(abs({scaled}) < pow(2, 62), floor({scaled}) + {GRID_ORIGIN}, NULL)"
    # The explode prevents downstream filters from re-evaluating the quantization.
    point_expr = f"explode_outer(array(transform(embedding, c -> {quantized}))) AS x"
    points = embeddings.selectExpr("vec_id", point_expr).where(is_finite("x"))
    distinct_points = stage(points.select("x").distinct(), "points")
    model = fit_whitening(distinct_points, WHITENED_COMPONENTS, "x")

    has_expected_length = size("x") == len(model.origin)
    coordinates = distinct_points.where(has_expected_length).select(posexplode("x"))
    sums = (
        coordinates.groupBy("pos").agg(expr("sum(CAST(col AS decimal(28)))")).collect()
    )
    deviation = exact_deviation("x", model.n, [int(total) for _, total in sorted(sums)])
    return (
        whiten_embeddings(points.where(has_expected_length), model, "x")
        .select("vec_id", deviation.alias("deviation"), "whitened")
        .select("*", posexplode_outer("whitened"))
        .where("pos IS NOT NULL")
        .select(
            "vec_id",
            (col("pos") + 1).alias("component"),
            lit(model.n).cast("long").alias("n"),
            "deviation",
            col("col").alias("whitened"),
            get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
                "explained"
            ),
            lit(model.identity_error(distinct_points, "x")).alias("identity_error"),
        )
    )


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform, hashing the output and its round-tripped text."""
    return fill_in_middle(read_documents(spark, data_dir)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(col("text"), col("form")), 256).alias("restored_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_repartitioned(spark, f"{data_dir}/embeddings.parquet", "vec_id")
    index = permutations.build_index(
        embeddings, make_scratch_path(spark, "permutations")
    )
    nearest = nearest_neighbours(
        index, embeddings.where(col("vec_id") % QUERY_ID_MODULUS == 0)
    )
    return nearest.withColumnRenamed("distance", "score")
