"""Join keys, filtering and sampling for document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from chargeatlas.functions.columns import ColumnOrName
from chargeatlas.operators.joins import broadcast_if_few


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def document_key() -> Column:
    """Build the ``document`` join key from the id and a hash of the text.

    Unlike the id alone, this key is null-safe and distinguishes different texts that share
    an id.
    """
    return struct("doc_id", xxhash64(sanitize_text()).alias("text_hash")).alias(
        "document"
    )


def join_documents(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow, materialized ``lookup`` table on the ``document`` key.

    Document columns are nested in a ``row`` struct to avoid name collisions. Texts are not
    shuffled as long as ``lookup`` is small enough to broadcast.
    """
    keyed_docs = docs.select(struct("*").alias("row"), document_key())
    return keyed_docs.join(broadcast_if_few(lookup), "document", how)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash, regardless of row order or partitioning."""
    row_hash = xxhash64(*df.columns)
    # Downsample first so that the final sort does not receive ``max_rows`` rows from every task.
    downsampled = df.filter(pmod(row_hash, lit(max(df.count(), 1))) < 2 * max_rows)
    return downsampled.distinct().orderBy(row_hash).limit(max_rows)


def sample_class(
    docs: DataFrame, labels: DataFrame, label: int, max_rows: int
) -> DataFrame:
    """Sample the ``doc_id`` of up to ``max_rows`` documents with the given ``label``."""
    ids = labels.filter(col("label") == label).select("doc_id")
    return bounded_sample(
        ids.join(docs.select("doc_id").distinct(), "doc_id", "semi"), max_rows
    )
