"""Maximum inner product search with RaBitQ one-bit quantization (Gao and Long, SIGMOD 2024).

All vectors are indexed in blocks of bounded size. Each vector's residual from the block centroid
is randomly rotated and encoded as packed sign bits plus a few correction factors. These give an
unbiased inner product estimate with an error bound, so only vectors whose upper bound reaches the
top exact scores are reranked. Queries are run against each block in batches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from chargeatlas.operators.ranking import first_per_key, top_n_per_key

# Approximate number of vector components per index block and per query batch.
BLOCK_VALUES = 1 << 19
# The error bound in standard deviations. A true neighbour is missed only if it is exceeded.
CONFIDENCE = 2.5

_QUERY_BATCH_SIZE = 64
_BLOCK_SCHEMA = (
    "dimension int, block long, ids binary, vectors binary, centre binary, codes binary, "
    "corrections binary"
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantizer:
    """A binary quantizer with codes of at least ``least_bits`` bits and a seeded rotation."""

    least_bits: int = 256
    seed: int = 0

    def rotation(self, dimension: int) -> np.ndarray:
        """Return a random projection into the code space that preserves lengths and angles."""
        bits = -(-max(dimension, self.least_bits) // 8) * 8
        gaussian = np.random.default_rng(self.seed).standard_normal((bits, dimension))
        return np.linalg.qr(gaussian).Q.T

    def encode(
        self, vectors: np.ndarray, centroid: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and the correction rows (scale, shift, standard error)."""
        rotated = (vectors - centroid) @ self.rotation(len(centroid))
        bits = rotated.shape[1]
        squared_norm = np.square(rotated).sum(1)
        l1_norm = np.abs(rotated).sum(1)
        scale = np.divide(
            squared_norm, l1_norm, out=np.zeros(len(vectors)), where=l1_norm > 0
        )
        error = np.sqrt((scale**2 * bits - squared_norm).clip(min=0) / (bits - 1))
        corrections = np.stack([scale, (vectors - centroid) @ centroid, error])
        return np.packbits(rotated > 0, axis=1), corrections

    def estimator(
        self, codes: np.ndarray, corrections: np.ndarray, centroid: np.ndarray
    ):
        """Build a function that maps queries to inner product estimates and standard errors."""
        rotation = self.rotation(len(centroid))
        signs = np.unpackbits(codes, axis=1).T * 2.0 - 1
        scale, shift, error = corrections

        def estimate(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            residuals = queries - centroid
            products = (
                (residuals @ rotation @ signs) * scale
                + shift
                + (queries @ centroid)[:, None]
            )
            return products, np.outer(np.linalg.norm(residuals, axis=1), error)

        return estimate


@dataclass(frozen=True)
class Index:
    """A vector index with one ``blocks`` row per dimension and block id below ``block_count``."""

    blocks: DataFrame
    block_count: int
    quantizer: Quantizer


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Cast vectors to double, drop invalid rows, deduplicate by id and add ``dimension``."""
    valid_vectors = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    ).filter(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return first_per_key(valid_vectors, ["vec_id"], ["vector"]).withColumn(
        "dimension", size("vector")
    )


def _count_buckets(vectors: DataFrame, values_per_bucket: int) -> int:
    """Return the number of buckets needed for about ``values_per_bucket`` components each.

    Every vector counts as at least 64 components.
    """
    (total,) = vectors.agg(F.sum(greatest(size("embedding"), lit(64)))).first()
    return (total or 0) // values_per_bucket + 1


def _bucket_id(bucket_count: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(bucket_count))


def _explode_bucket_ids(bucket_count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(bucket_count - 1)))


def _ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def build_index(
    vectors: DataFrame,
    quantizer: Quantizer = Quantizer(),
    block_values: int = BLOCK_VALUES,
) -> Index:
    """Build an index over all (vec_id, embedding) rows. No training sample is used.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or
    non-finite component. Duplicate ids keep the lexicographically smallest vector. Other columns
    are ignored.
    """

    def encode_block(table: pa.Table) -> pa.Table:
        ids, matrix = _ids_and_vectors(table)
        centroid = matrix.mean(0)
        codes, corrections = quantizer.encode(matrix, centroid)
        arrays = dict(
            ids=ids,
            vectors=matrix,
            centre=centroid,
            codes=codes,
            corrections=corrections,
        )
        group_key = {name: table[name][:1] for name in ("dimension", "block")}
        return pa.table(
            group_key | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    block_count = _count_buckets(vectors, block_values)
    grouped = (
        _select_valid_vectors(vectors)
        .withColumn("block", _bucket_id(block_count))
        .groupBy("dimension", "block")
    )
    return Index(
        grouped.applyInArrow(encode_block, _BLOCK_SCHEMA), block_count, quantizer
    )


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    margins: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of the top ``k`` vectors, breaking ties by row order.

    The top ``k`` estimates are scored first. Their minimum exact score is the pruning threshold:
    other vectors are candidates only if their estimate plus margin reaches it.
    """

    def score_exact(indices: np.ndarray) -> np.ndarray:
        # Avoid matmul: its summation order can vary, giving identical vectors different scores.
        return (vectors[indices] * query).sum(1)

    approx_top_k = np.argpartition(estimates, -k)[-k:]
    candidates = np.union1d(
        approx_top_k,
        np.flatnonzero(estimates + margins >= score_exact(approx_top_k).min()),
    )
    scores = score_exact(candidates)
    top_k = np.argsort(-scores, kind="stable")[:k]
    return candidates[top_k], scores[top_k]


def _search_block(
    block: pa.Table, batch: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> pa.Table:
    """Return a block's top ``k`` matches for each query in a batch, excluding self-matches."""
    if not len(block) or not len(batch):
        return _MATCH_SCHEMA.empty_table()

    def read_array(name: str, dtype: type = np.float64) -> np.ndarray:
        return np.frombuffer(block[name][0].as_py(), dtype)

    ids = read_array("ids", np.int64)
    vectors, codes = (
        a.reshape(len(ids), -1)
        for a in (read_array("vectors"), read_array("codes", "u1"))
    )
    estimate = quantizer.estimator(
        codes, read_array("corrections").reshape(3, -1), read_array("centre")
    )
    max_norm = np.linalg.norm(vectors, axis=1).max()
    query_ids, queries = _ids_and_vectors(batch)

    matches = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        chunk = slice(start, start + _QUERY_BATCH_SIZE)
        for query_id, query, estimates, errors in zip(
            query_ids[chunk], queries[chunk], *estimate(queries[chunk]), strict=True
        ):
            is_self_match = ids == query_id
            estimates[is_self_match] = -np.inf
            rounding_tolerance = 1e-12 * max_norm * (max_norm + np.linalg.norm(query))
            if match_count := min(k, len(ids) - is_self_match.sum()):
                margins = confidence * errors + rounding_tolerance
                indices, scores = _rerank(
                    query, vectors, estimates, margins, match_count
                )
                matches.append((np.full(match_count, query_id), ids[indices], scores))
    columns = [np.concatenate(parts) for parts in zip(*matches)]
    return (
        pa.table(columns, schema=_MATCH_SCHEMA)
        if matches
        else _MATCH_SCHEMA.empty_table()
    )


def search(
    index: Index,
    queries: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    batch_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each (vec_id, embedding) query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact inner product
    in double precision; ties go to the smaller id. The query's own id and vectors of a different
    dimension are excluded. If fewer than ``k`` vectors remain, all are returned. Empty inputs and
    queries that ``build_index`` would drop produce no rows.
    """
    quantizer = index.quantizer
    batch_count = _count_buckets(queries, batch_values)
    group_keys = ("dimension", "block", "batch")
    blocks = index.blocks.withColumn("batch", _explode_bucket_ids(batch_count))
    query_batches = (
        _select_valid_vectors(queries)
        .withColumn("batch", _bucket_id(batch_count))
        .withColumn("block", _explode_bucket_ids(index.block_count))
    )
    matches = (
        blocks.groupBy(*group_keys)
        .cogroup(query_batches.groupBy(*group_keys))
        .applyInArrow(
            lambda block, batch: _search_block(block, batch, quantizer, k, confidence),
            "query_id long, vec_id long, score double",
        )
    )
    nearest = top_n_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return nearest.select("query_id", "rank", "vec_id", "score")
