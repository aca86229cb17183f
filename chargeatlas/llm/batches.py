"""Helpers for Arrow batches of text: applying UDFs, splitting words and hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chargeatlas.functions.columns import ColumnOrName
from chargeatlas.llm.documents import sanitize_text

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"

# Spark's default batch sizes suit narrow rows. A text batch can reach tens of megabytes, with
# several copies in the executor and its Python workers, neither of which frees memory promptly.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def use_small_batches(spark: SparkSession) -> None:
    """Apply ``SMALL_BATCH_CONF`` to the session to reduce Parquet and Arrow batch sizes."""
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, value)


def apply_text_udf(
    func: Callable[[str], object], result_type: str, text: ColumnOrName
) -> Column:
    """Apply ``func`` to each text in an Arrow UDF, passing nulls as empty strings."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return arrow_udf(apply, spark_type)(sanitize_text(text))


def chunk_by_size(sizes: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Split a batch into slices whose ``sizes`` sum to about ``chunk_size``, to bound memory."""
    sizes = sizes.to_numpy()
    _, starts = np.unique((sizes.cumsum() - sizes) // chunk_size, return_index=True)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(strings))


def combine_hashes(context_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    """Combine each context hash with the next word's hash into one 64-bit hash."""
    for multiplier in _HASH_MULTIPLIERS:
        context_hash = (context_hash ^ (context_hash >> np.uint64(31))) * np.uint64(
            multiplier
        )
    return context_hash ^ word_hash


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts, flattened in text order."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split each text into lowercase words made of letters, marks and digits."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(texts), f"[^{WORD_CHARACTERS}]+")
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word), minlength=len(texts)
    )
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each flattened element's parent list index, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each flattened element's zero-based position in its list, given the list lengths."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
