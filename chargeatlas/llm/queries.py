"""Queries that run the corpus operators on the full tables in a data directory."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    arrow_udf,
    col,
    concat_ws,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from chargeatlas.llm import (
    backoff,
    bpe,
    credentials,
    extraction,
    neighbours,
    simhash,
    toxicity,
)
from chargeatlas.llm.decontamination import measure_contamination
from chargeatlas.llm.licenses import scan_licenses
from chargeatlas.llm.quality import score_quality
from chargeatlas.llm.tables import QUALITY, TOXIC, Target, read_corpus_table

# License phrases whose counts and positions are reported separately in the license report.
_BASE_PHRASES = ("mit license", "apache license", "general public license")


def _join_with_commas(values: Column) -> Column:
    return array_join(values, ",")


def _sha256(value: Column) -> Column:
    return sha2(value, 256)


def _select_predictions(
    scored: DataFrame, target: Target, evidence_col: str
) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = target.is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted, evidence_col)


def _digest_ids(lists: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each ID list, encoded as little-endian uint32 values."""
    digests = [
        hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in lists
    ]
    return pa.array(digests, pa.string())


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using weights trained on markup-derived labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    weights = extraction.fit_weights(extraction.label_by_markup(pages))
    return extraction.extract_main_text(pages, weights).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, QUALITY.training_labels(spark, data_dir))
    return _select_predictions(scored, QUALITY, "strength")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.tokenize(docs, bpe.read_ranks()).select(
        "doc_id",
        "n_tokens",
        arrow_udf(_digest_ids, "string")("token_ids").alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    components = simhash.near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.withColumn("fingerprint", simhash.as_hex(col("fingerprint")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 by inner product, querying every twentieth ID."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, terms and positions of the three most common licenses."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_mentions = F.filter(
        "mentions", lambda mention: mention["phrase"].isin(*_BASE_PHRASES)
    )
    return scanned.withColumn("base", base_mentions).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _join_with_commas(sort_array(array_distinct("base.label"))).alias(
            "base_labels"
        ),
        _join_with_commas(sort_array(array_union("base.label", "labels"))).alias(
            "labels"
        ),
        "score",
        "terms",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per document that match a benchmark, exactly and allowing two inserted words."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return measure_contamination(docs, items, slop=2).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(_join_with_commas(item_ids)).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of the strong matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return _join_with_commas(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        )

    strong_kinds = credentials.STRONG_KINDS
    return credentials.scan_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        _sha256(format_spans(filter_spans(*strong_kinds))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with stupid backoff over leave-one-out trigram counts."""
    return backoff.score_documents(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, TOXIC.training_labels(spark, data_dir))
    return _select_predictions(toxicity.score_toxicity(docs, model), TOXIC, "log_ratio")
