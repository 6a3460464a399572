"""Exact top-k inner product search with term-at-a-time scoring.

Each shard is converted to posting lists. For each query term, the postings are multiplied by the
query weight and accumulated into a dense array with one score per shard row (Turtle and Flood,
"Query Evaluation: Strategies and Optimizations", 1995), so the cost scales with the nonzero values
and nothing is pruned. ``np.partition`` selects each shard's top rows, and the results are merged.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, size, struct, transform
from pyspark.sql.types import IntegralType

from rillstat.llm.batches import sizes_to_offsets
from rillstat.llm.tiles import (
    MIN_SHARDS,
    all_finite,
    assign_partitions,
    deduplicate_vectors,
    search_tiles,
)
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

VALUES_PER_SHARD = 2**21
VALUES_PER_BLOCK = 2**20
_INT64_INFO = np.iinfo(np.int64)


def to_sparse(dense: Column) -> Column:
    """Convert a dense array to ``term, weight`` entries, dropping zeros and keeping nulls as null weights."""
    entries = transform(
        dense, lambda weight, term: struct(term.alias("term"), weight.alias("weight"))
    )
    return F.filter(entries, lambda entry: ~entry["weight"].eqNullSafe(0))


def _flatten_sparse_vectors(
    table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry count of each row and the flattened terms and weights."""
    vectors = table["vector"].combine_chunks()
    terms, weights = vectors.flatten().flatten()
    return vectors.value_lengths().to_numpy(), terms.to_numpy(), weights.to_numpy()


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [
            above_threshold,
            np.flatnonzero(scores == threshold)[: k - len(above_threshold)],
        ]
    )


def _search_shard(k: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    k = min(k, len(shard))
    sizes, terms, weights = _flatten_sparse_vectors(shard)
    term_order = np.argsort(terms, kind="stable")
    terms = terms[term_order]
    weights = weights[term_order]
    rows = np.repeat(np.arange(len(shard)), sizes)[term_order]

    query_sizes, query_terms, query_weights = _flatten_sparse_vectors(block)
    starts = np.searchsorted(terms, query_terms)
    stops = np.searchsorted(terms, query_terms, side="right")
    query_offsets = sizes_to_offsets(query_sizes)
    max_l1_norm = np.bincount(rows, np.abs(weights.astype(float))).max(initial=0)
    top_rows = np.empty((len(block), k), np.int64)
    top_scores = np.empty((len(block), k), weights.dtype)
    for query, span in enumerate(map(slice, query_offsets, query_offsets[1:])):
        # Use Python's arbitrary-precision integers for sums that might overflow int64.
        may_overflow = (
            weights.dtype == np.int64
            and max_l1_norm * np.abs(query_weights[span].astype(float)).sum() >= 2**62
        )
        scores = np.zeros(len(shard), object if may_overflow else weights.dtype)
        for weight, start, stop in zip(
            query_weights[span].tolist(), starts[span].tolist(), stops[span].tolist()
        ):
            np.add.at(
                scores,
                rows[start:stop],
                weight * weights[start:stop].astype(scores.dtype, copy=False),
            )
        scores = (
            scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            if may_overflow
            else np.nan_to_num(scores, copy=False)
        )
        top_rows[query] = _top_k_indices(scores, k)
        top_scores[query] = scores[top_rows[query]]
    query_ids = np.repeat(block["vec_id"].to_numpy(), k)
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": shard["vec_id"].take(top_rows.ravel()),
            "score": top_scores.ravel(),
        }
    )


def top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_own: bool = True,
    shard_values: int = VALUES_PER_SHARD,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and a sparse ``vector``, an array of ``term, weight``. Scores are
    exact longs if all weights are integers and doubles otherwise, clamped to the range of their type.
    Vectors with no common term, including empty vectors, score 0. Ties go to the smaller id.
    ``exclude_own`` excludes the candidate with the same id as the query.

    Rows with a null id, vector, term or weight, or a non-finite weight, are dropped. Rows are
    deduplicated by id, keeping the smallest vector in sort order. Empty input returns an empty result.
    """
    inputs = [df.select("vec_id", "vector") for df in (candidates, queries)]
    is_integral = all(
        isinstance(
            df.schema["vector"].dataType.elementType["weight"].dataType, IntegralType
        )
        for df in inputs
    )

    def clean_vectors(df: DataFrame) -> DataFrame:
        terms = col("vector.term")
        weights = col("vector.weight")
        typed_vector = arrays_zip(terms, weights).cast(
            f"array<struct<term: long, weight: {'long' if is_integral else 'double'}>>"
        )
        valid_df = df.filter(all_finite(terms) & all_finite(weights))
        return deduplicate_vectors(
            valid_df.select(col("vec_id").cast("long"), typed_vector.alias("vector"))
        )

    shards = assign_partitions(
        clean_vectors(inputs[0]), "shard", size("vector"), shard_values, MIN_SHARDS
    )
    blocks = assign_partitions(
        clean_vectors(inputs[1]), "block", size("vector"), block_values
    )
    search = partial(_search_shard, k + exclude_own)
    return search_tiles(
        shards, blocks, search, "int64" if is_integral else "double", k, exclude_own
    )
