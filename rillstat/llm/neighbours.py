"""Approximate nearest neighbour search by cosine similarity, using one small-world graph per shard.

Shard size is bounded, so build time is linear in the number of rows. The index is a regular table
with one row per node; within a shard, the ``neighbours`` column maps directly to the graph's flat
adjacency array. Persist the index once and reuse it across searches.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    exists,
    size,
    sqrt,
    transform,
    try_divide,
    zeroifnull,
)

from rillstat.llm.batches import MAX_TASKS, sizes_to_offsets, concat_ranges
from rillstat.llm.exact_search import to_sparse, top_inner_products
from rillstat.llm.expressions import let, sum_over
from rillstat.llm.small_world import NO_NODE, SmallWorld
from rillstat.llm.tiles import (
    MIN_SHARDS,
    all_finite,
    assign_partitions,
    deduplicate_vectors,
    search_tiles,
)
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEGREE = 16
BUILD_BEAM_WIDTH = 48
SEARCH_BEAM_WIDTH = 128
VALUES_PER_SHARD = 2**19
VALUES_PER_BLOCK = 2**20
INDEX_SCHEMA = "shard int, node int, degree int, vec_ids array<long>, vector array<double>, neighbours array<int>"
_PAIRS_PER_BATCH = 2**12


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    return deduplicate_vectors(
        vectors.filter(
            all_finite(col("vector")) & exists("vector", lambda value: value != 0)
        )
    )


def _max_dimension(*tables: pa.Table) -> int:
    return max(
        pc.max(pc.list_value_length(table["vector"])).as_py() for table in tables
    )


def _to_scaled_matrix(table: pa.Table, dim: int) -> np.ndarray:
    """Return the vectors as a zero-padded matrix.

    Each row is scaled by a power of two, which is exact and keeps squared values in range.
    """
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(table), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity, summing strictly left to right so equal vectors tie across shards."""
    dot, left_sq_norm, right_sq_norm = (
        np.cumsum(a * b, axis=1)[:, -1]
        for a, b in ((left, right), (left, left), (right, right))
    )
    return dot / (np.sqrt(left_sq_norm) * np.sqrt(right_sq_norm))


def _build_shard(degree: int, beam: int, seed: int, table: pa.Table) -> pa.Table:
    """Build the graph for one shard and return its index rows.

    Duplicate vectors share a node; otherwise they would fill each other's neighbour lists and trap the search.
    """
    table = table.sort_by("vec_id")
    rng = np.random.default_rng([seed, table["shard"][0].as_py()])
    distinct, first_indices, inverse = np.unique(
        _to_scaled_matrix(table, _max_dimension(table)),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    order = rng.permutation(len(distinct))
    row_to_node = np.argsort(order)[inverse]
    graph = SmallWorld.build(_l2_normalize(distinct[order]), degree, beam, rng)
    ids = table["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    return pa.table(
        {
            "shard": table["shard"][: len(order)],
            "node": np.arange(len(order), dtype=np.int32),
            "degree": np.full(len(order), degree, np.int32),
            "vec_ids": pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(row_to_node)).astype(np.int32), ids
            ),
            "vector": table["vector"].take(first_indices[order]),
            "neighbours": pa.ListArray.from_arrays(
                graph.offsets.astype(np.int32), graph.links
            ),
        }
    )


def _search_shard(k: int, beam: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    shard = shard.sort_by("node")
    node_vectors, query_vectors = (
        _to_scaled_matrix(table, _max_dimension(shard, block))
        for table in (shard, block)
    )
    links = shard["neighbours"].combine_chunks()
    offsets = sizes_to_offsets(links.value_lengths().to_numpy())
    graph = SmallWorld(
        _l2_normalize(node_vectors),
        shard["degree"][0].as_py(),
        offsets,
        links.flatten().to_numpy(),
    )
    # Rescore 2 * k candidates exactly, since rounding error may reorder near ties.
    candidates = graph.search(_l2_normalize(query_vectors), max(beam, 2 * k))[
        :, : 2 * k
    ]
    queries = np.nonzero(candidates != NO_NODE)[0]
    nodes = candidates[candidates != NO_NODE]
    batches = np.array_split(np.arange(len(nodes)), len(nodes) // _PAIRS_PER_BATCH + 1)
    scores = np.concatenate(
        [
            _cosine_similarities(
                query_vectors[queries[batch]], node_vectors[nodes[batch]]
            )
            for batch in batches
        ]
    )
    ids = shard["vec_ids"].combine_chunks()
    ids_per_node = ids.value_lengths().to_numpy()
    result_counts = np.minimum(ids_per_node[nodes], k)
    return pa.table(
        {
            "query_id": block["vec_id"].take(np.repeat(queries, result_counts)),
            "vec_id": ids.flatten().take(
                concat_ranges(sizes_to_offsets(ids_per_node)[nodes], result_counts)
            ),
            "score": np.repeat(scores, result_counts),
        }
    )


def build_index(
    vectors: DataFrame,
    degree: int = DEGREE,
    beam: int = BUILD_BEAM_WIDTH,
    shard_values: int = VALUES_PER_SHARD,
    seed: int = 0,
) -> DataFrame:
    """Build an index over ``vec_id, embedding`` rows, with about ``shard_values`` vector components per shard.

    Rows are dropped if the id is null or the vector is null, empty, all zeros or contains a null or
    non-finite component. Duplicate ids keep only their smallest vector. Shorter vectors are
    zero-padded. Empty input produces an empty index.
    """
    if degree < 2:
        raise ValueError("a node needs at least two links")
    sharded, num_shards = assign_partitions(
        _select_valid_vectors(vectors),
        "shard",
        size("vector"),
        shard_values,
        MIN_SHARDS,
    )
    by_shard = sharded.repartitionById(min(num_shards, MAX_TASKS), "shard").groupBy(
        "shard"
    )
    return by_shard.applyInArrow(
        lambda shard: _build_shard(degree, beam, seed, shard), INDEX_SCHEMA
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam: int = SEARCH_BEAM_WIDTH,
    exclude_own: bool = True,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Search a persisted index for the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the cosine
    similarity of the original vectors in double precision, with ties broken by the smaller id.
    ``exclude_own`` excludes the row with the query's id. Queries are filtered, deduplicated and
    padded as in ``build_index``. The result is empty if either input is empty. A wider ``beam``
    improves recall at a higher cost.
    """
    num_shards = index.agg(zeroifnull(F.max("shard"))).first()[0] + 1
    query_blocks = assign_partitions(
        _select_valid_vectors(queries), "block", size("vector"), block_values
    )
    return search_tiles(
        (index, num_shards),
        query_blocks,
        partial(_search_shard, k + exclude_own, beam),
        "double",
        k,
        exclude_own,
    )


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    exclude_own: bool = True,
) -> float:
    """Compute recall@k of ``results`` against exhaustive search.

    Results that tie with a true neighbour count as hits. Returns 1.0 if there are no true neighbours.
    """

    def normalize_vectors(df: DataFrame) -> DataFrame:
        norm = sqrt(sum_over(col("vector"), lambda value: value * value))
        unit_vector = let(
            norm,
            lambda length: transform("vector", lambda value: try_divide(value, length)),
        )
        return _select_valid_vectors(df).withColumn("vector", to_sparse(unit_vector))

    exact = top_inner_products(
        normalize_vectors(vectors), normalize_vectors(queries), k, exclude_own
    )
    expected = exact.groupBy("query_id").agg(
        F.min("score").alias("lowest"), count("*").alias("wanted")
    )
    scores = (
        results.filter(col("rank") <= k)
        .groupBy("query_id")
        .agg(collect_list("score").alias("scores"))
    )
    hits = zeroifnull(
        array_size(F.filter("scores", lambda score: score >= col("lowest") - 1e-14))
    )
    recall = (
        expected.join(scores, "query_id", "left")
        .agg(F.sum(hits) / F.sum("wanted"))
        .first()[0]
    )
    return 1.0 if recall is None else recall
