"""Score documents with Stupid Backoff (Brants et al., EMNLP 2007) using corpus-wide counts.

For each order, the documents are exploded into n-grams and partitioned by hash. Each partition
aggregates its shard of the count table and joins it to its n-grams. The joined counts are then
shuffled back to their documents, where the scores are summed. No model is collected or broadcast.

N-grams are pre-aggregated per block of documents and shuffled as arrays. This limits skew, since a
frequent n-gram adds only one element per block, and amortizes per-row overhead. N-grams are keyed
by 64-bit hashes; even among 10^13 n-grams, fewer than one in a million collide.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from chargeatlas.llm.batches import (
    to_list_array,
    combine_hashes,
    hash_strings,
    parent_indices,
    places,
    chunk_by_size,
    split_words,
)
from chargeatlas.llm.documents import sanitize_text
from chargeatlas.operators.reshape import union_all
from chargeatlas.storage.scratch import materialize, shuffle_cleanup, scratch_tables

ORDER = 3
BACKOFF = 0.4
# Approximate bytes of text per block, and input words per n-gram partition.
BLOCK_BYTES = 6 << 20
PARTITION_WORDS = 1 << 20

_BLOCK_SCHEMA = (
    "doc_ids array<long>, n_words long, lengths binary, vocabulary binary, codes binary"
)
# Each block is a multi-megabyte row, so the Parquet writer must check its size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def _encode_blocks(docs: DataFrame, block_bytes: int, **flags: bool) -> DataFrame:
    """Pack documents into one row per block, with words as dictionary-encoded hashes."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(pc.binary_length(batch["text"]), block_bytes):
                words = split_words(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "doc_ids": to_list_array(
                            batch["doc_id"][chunk], [len(words.lengths)]
                        ),
                        "n_words": [len(words.codes)],
                        "lengths": [words.lengths.tobytes()],
                        "vocabulary": [hash_strings(words.vocabulary).tobytes()],
                        "codes": [words.codes.tobytes()],
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    blocks = texts.mapInArrow(encode_batches, _BLOCK_SCHEMA)
    return blocks.withColumns({name: lit(value) for name, value in flags.items()})


def _read_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into its word hashes and per-document word counts."""
    words = np.frombuffer(block["vocabulary"], np.uint64)[
        np.frombuffer(block["codes"], np.int32)
    ]
    return words, np.frombuffer(block["lengths"], np.int64)


def _hash_ngrams(
    words: np.ndarray, lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and end positions of n-grams that do not cross a document boundary."""
    ends = np.flatnonzero(places(lengths) >= n - 1)
    ngrams = words[ends - (n - 1)]
    for offset in reversed(range(n - 1)):
        ngrams = combine_hashes(ngrams, words[ends - offset])
    return ngrams, ends


def _explode_ngrams(blocks: DataFrame, n: int, num_partitions: int) -> DataFrame:
    """Return sorted distinct ``grams`` and their ``counts`` per ``block`` and ``partition``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            ngrams, counts = np.unique(
                _hash_ngrams(*_read_block(block), n)[0], return_counts=True
            )
            # Range-partition the hashes so that n-grams stay sorted across partitions.
            partition_ids = (ngrams >> np.uint64(32)) * np.uint64(
                num_partitions
            ) >> np.uint64(32)
            partition_ids, sizes = np.unique(
                partition_ids.view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {
                    "block": np.full(len(partition_ids), block["block"]),
                    "partition": partition_ids,
                    "grams": to_list_array(ngrams.view(np.int64), sizes),
                    "counts": to_list_array(
                        counts.astype(np.int32) * block["counted"], sizes
                    ),
                    "scored": np.full(len(partition_ids), block["scored"]),
                }
            )

    schema = "block long, partition long, grams array<long>, counts array<int>, scored boolean"
    return blocks.drop("doc_ids").mapInArrow(count_ngrams, schema)


def _join_partition(partition: pa.Table) -> pa.Table:
    """Aggregate one partition's n-gram counts and join the totals to the scored blocks."""
    ngrams, counts = (partition[name].combine_chunks() for name in ("grams", "counts"))
    ngram_indices = ngrams.flatten().dictionary_encode().indices.to_numpy()
    count_table = np.bincount(ngram_indices, counts.flatten()).astype(np.int64)
    totals = to_list_array(count_table[ngram_indices], ngrams.value_lengths())
    joined = partition.select(["block", "partition"]).append_column("totals", totals)
    return joined.filter(partition["scored"])


def _join_counts(ngrams: DataFrame) -> DataFrame:
    """Return the corpus-wide n-gram ``totals`` for each ``block`` and ``partition``."""
    schema = "block long, partition long, totals array<long>"
    return ngrams.groupBy("partition").applyInArrow(_join_partition, schema)


def _sum_scores(
    blocks: pa.Table, joined: pa.Table, corpus_words: int, order: int, backoff: float
) -> pa.Table:
    """Score one block's documents using the corpus-wide n-gram counts of every order."""
    (block,) = blocks.to_pylist()
    words, lengths = _read_block(block)
    doc_indices = parent_indices(lengths)
    context_counts = (corpus_words - block["counted"] * lengths)[doc_indices]
    scores = 1 / (context_counts + 1)
    matched_order = np.zeros(len(words), np.int8)

    for n in range(1, order + 1):
        ngrams, ends = _hash_ngrams(words, lengths, n)
        ngram_indices = np.unique_inverse(ngrams).inverse_indices
        totals = joined.filter(joined["n"].to_numpy() == n).sort_by("partition")[
            "totals"
        ]
        counts = np.zeros(len(words), np.int64)
        counts[ends] = totals.combine_chunks().flatten().to_numpy()[ngram_indices]
        if block["counted"]:
            _, inverse, in_doc_counts = np.unique(
                doc_indices[ends] * len(ngrams) + ngram_indices,
                return_inverse=True,
                return_counts=True,
            )
            counts[ends] -= in_doc_counts[inverse]
        scores[ends] *= backoff
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        matched_order[counts > 0] = n
        context_counts = np.roll(counts, 1)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(lengths)).astype(float)

    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_words": lengths,
            "n_unseen": sum_by_document(matched_order == 0).astype(np.int64),
            "n_full_order": sum_by_document(matched_order == order).astype(np.int64),
            "log10_score": sum_by_document(np.log10(scores)),
        }
    )


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
    partition_words: int = PARTITION_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``log10_score``, summed over all ``n_words`` of its text.

    A word's score is the relative frequency of the longest ``corpus`` n-gram ending at that word,
    multiplied by ``backoff`` for each missing higher order. An out-of-vocabulary word backs off
    once more, to 1 / (corpus word count + 1). Without a corpus, rows are scored leave-one-out
    against all other rows, so their own n-grams do not inflate the score. Counts are not pruned.

    ``perplexity`` is the inverse geometric mean of the word scores, or null if there are no words.
    ``n_unseen`` counts out-of-vocabulary words and ``n_full_order`` counts words matched at the
    full ``order``. Null and empty texts have no words and score 0. Duplicate rows are each counted
    and scored. Ids may be null, other columns are ignored, and empty input returns no rows.
    """
    blocks = _encode_blocks(docs, block_bytes, counted=corpus is None, scored=True)
    if corpus is not None:
        blocks = blocks.union(
            _encode_blocks(corpus, block_bytes, counted=True, scored=False)
        )

    with scratch_tables() as keep, shuffle_cleanup(docs.sparkSession):
        # Materialize the blocks so that their contents and ids are stable across task retries.
        blocks = keep(
            blocks.withColumn("block", monotonically_increasing_id()),
            _LARGE_ROW_WRITE_OPTIONS,
        )
        total_words, corpus_words = blocks.selectExpr(
            "coalesce(sum(n_words), 0)",
            "coalesce(sum(n_words) FILTER (WHERE counted), 0)",
        ).first()
        num_partitions = total_words // partition_words + 1
        joined = union_all(
            keep(_join_counts(_explode_ngrams(blocks, n, num_partitions))).withColumn(
                "n", lit(n)
            )
            for n in range(order, 0, -1)
        )
        by_block = (
            blocks.filter("scored").groupBy("block").cogroup(joined.groupBy("block"))
        )
        scores = by_block.applyInArrow(
            lambda block, totals: _sum_scores(
                block, totals, corpus_words, order, backoff
            ),
            "doc_id long, n_words long, n_unseen long, n_full_order long, log10_score double",
        )
        perplexity = expr("power(10, -try_divide(log10_score, n_words))")
        return materialize(scores).withColumn("perplexity", perplexity)
