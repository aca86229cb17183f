"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names. Texts are never truncated,
all columns are nullable, and empty input produces empty output.

Stages run sequentially on the same executors, so those that use Python lower the session's batch
sizes to limit memory usage. These settings do not affect results. ``run`` restores them; a stage
called directly does not, because the DataFrame it returns is evaluated lazily.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from chargeatlas.llm import bpe, credentials, decontamination, simhash, toxicity
from chargeatlas.llm.batches import SMALL_BATCH_CONF, use_small_batches
from chargeatlas.llm.tables import TOXIC, read_corpus_table
from chargeatlas.session import session_settings
from chargeatlas.storage.scratch import materialize, successive_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``data_dir``.

    Identical texts get the same prediction. Null and empty texts are kept unless most labels are toxic.
    """
    use_small_batches(spark)
    training_df = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(training_df, TOXIC.training_labels(spark, data_dir))
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near duplicates.

    Identical rows are deduplicated. Null and empty texts form one cluster, and null IDs sort last.
    """
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Shorter items must match in full. Identical texts get the same result; null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` without dropping any documents.

    Texts without credentials, including null and empty texts, are unchanged. Duplicates are kept.
    """
    is_redacted = col("text").contains(credentials.PLACEHOLDER)
    n_chars = when(is_redacted, length("text")).otherwise(col("n_chars"))
    return credentials.redact_secrets(docs).withColumn("n_chars", n_chars)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they decode back to the original text.

    Null and empty texts produce no tokens. Duplicates are kept.
    """
    use_small_batches(spark)
    return bpe.tokenize(docs, bpe.read_ranks()).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with session_settings(
        spark, SMALL_BATCH_CONF
    ), successive_tables() as replace_table:
        for _, stage in cleaning_stages:
            docs = replace_table(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir))
