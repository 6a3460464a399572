import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import explode

from rillstat.distributed.scratch import materialize
from rillstat.llm import queries
from rillstat.llm.exact_search import top_inner_products
from rillstat.llm.neighbours import (
    BUILD_BEAM_WIDTH,
    DEGREE,
    SEARCH_BEAM_WIDTH,
    build_index,
    measure_recall,
    nearest_neighbours,
)
from rillstat.llm.small_world import SmallWorld
from tests.llm.corpus import get_physical_plan, with_conflicting_columns

SPARSE_SCHEMA = "vec_id long, vector array<struct<term: int, weight: long>>"
DENSE_SCHEMA = "vec_id long, embedding array<float>"
INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def rank_top_k(scores, k):
    top_k = {
        query: sorted(hits.items(), key=lambda pair: (-pair[1], pair[0]))[:k]
        for query, hits in scores.items()
    }
    return sorted(
        (query, rank, *pair)
        for query, hits in top_k.items()
        for rank, pair in enumerate(hits, 1)
    )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_exact_search_matches_brute_force_across_tiles(spark):
    rng = random.Random(8)
    vectors = {
        i: {
            term: rng.randint(-2, 2)
            for term in rng.sample(range(12), rng.randint(0, 5))
        }
        for i in range(120)
    }
    rows = [(i, list(vector.items())) for i, vector in vectors.items()]
    edge_case_rows = [
        rows[0],
        rows[1],
        (None, [(1, 9)]),
        (200, None),
        (201, [(1, None)]),
        (202, [(None, 9)]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows + edge_case_rows, SPARSE_SCHEMA)
    )
    result_df = top_inner_products(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        k=7,
        shard_values=200,
        block_values=40,
    )
    scores = {
        q: {
            i: sum(
                weight * candidate.get(term, 0) for term, weight in vectors[q].items()
            )
            for i, candidate in vectors.items()
            if i != q
        }
        for q in range(0, 120, 10)
    }
    assert collect_sorted_rows(result_df) == rank_top_k(scores, 7)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


def test_exact_report_rounds_down_and_handles_edge_case_vectors(spark, tmp_path):
    vectors = {
        0: [-0.0001, 1.0],
        1: [1.0, 1.0],
        2: [0.0, 0.0],
        3: [],
        4: [0.0, 3e38],
        5: [1.0],
    }
    vectors |= {100 * i: vector for i, vector in enumerate(INVALID_EMBEDDINGS, 1)}
    spark.createDataFrame(list(vectors.items()), DENSE_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = rank_top_k({0: {1: 1024 * 1023, 2: 0, 3: 0, 4: 2**63 - 1, 5: -1024}}, 10)
    assert (
        collect_sorted_rows(queries.exact_top_products(spark, str(tmp_path)))
        == expected
    )


def test_exact_report_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(queries.EXACT_TOP_PRODUCTS_SQL).fetchall()
    assert collect_sorted_rows(queries.exact_top_products(spark, data_dir)) == sorted(
        expected
    )


def test_graph_recall_meets_threshold_with_many_near_duplicates():
    rng = np.random.default_rng(9)
    points = rng.normal(size=(3000, 64))
    points[::3] = points[0] + 0.01 * points[::3]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = SmallWorld.build(points, DEGREE, BUILD_BEAM_WIDTH, rng)
    retrieved = graph.search(points[:200], SEARCH_BEAM_WIDTH)
    ground_truth = np.argsort(-points[:200] @ points.T, axis=1)[:, 1:6]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(ground_truth, retrieved)
            ]
        )
        >= 0.95
    )
    assert graph.links.ndim == 1 and np.diff(graph.offsets).max() > 3 * DEGREE


def test_nearest_neighbours_handles_edge_case_and_duplicate_vectors(spark):
    vectors = {
        0: [1.0, 0.0],
        1: [3.0, 4.0],
        2: [6.0, 8.0],
        3: [2.0],
        4: [-1.0, 0.0, 0.0],
        **{i: [0.0, 5.0] for i in range(10, 70)},
    }
    invalid_rows = [
        (100 + i, vector)
        for i, vector in enumerate([*INVALID_EMBEDDINGS, [], [0.0, 0.0]])
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(
            [*vectors.items(), (1, [3.0, 4.0]), (None, [1.0]), *invalid_rows],
            DENSE_SCHEMA,
        )
    )
    index = materialize(build_index(vectors_df))
    assert sorted(
        row[0] for row in index.select(explode("vec_ids")).collect()
    ) == sorted(vectors)

    def cosine_similarity(a, b):
        return sum(x * y for x, y in zip(a, b)) / (math.hypot(*a) * math.hypot(*b))

    query_df = vectors_df.filter("vec_id IN (0, 11) OR vec_id >= 100")
    scores = {
        q: {
            i: cosine_similarity(vectors[q], candidate)
            for i, candidate in vectors.items()
            if i != q
        }
        for q in (0, 11)
    }
    for k in (5, 100):
        assert collect_sorted_rows(
            nearest_neighbours(index, query_df, k, block_values=10)
        ) == rank_top_k(scores, k)


def test_neighbour_report_meets_recall_threshold(spark, data_root):
    vectors_df = queries.embeddings(spark, f"{data_root}/sf0.1")
    query_df = vectors_df.filter("vec_id % 50 = 0")
    result_df = materialize(queries.graph_neighbours(spark, f"{data_root}/sf0.1"))
    assert measure_recall(result_df, vectors_df, query_df) >= 0.95
    assert (
        0.35
        <= measure_recall(result_df.filter("rank <= 2"), vectors_df, query_df)
        <= 0.4
    )


@pytest.mark.parametrize("empty_side", [0, 1])
def test_empty_corpus_or_query_set_returns_no_results(spark, empty_side):
    sparse = spark.createDataFrame([(1, [(0, 1)])], SPARSE_SCHEMA)
    dense = spark.createDataFrame([(1, [1.0])], DENSE_SCHEMA)
    sizes = (empty_side, 1 - empty_side)
    assert (
        top_inner_products(*map(sparse.limit, sizes), exclude_own=False).collect() == []
    )
    assert (
        nearest_neighbours(
            build_index(dense.limit(sizes[0])), dense.limit(sizes[1]), exclude_own=False
        ).collect()
        == []
    )
