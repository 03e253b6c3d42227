import math

import numpy as np

from passagework.llm import queries
from passagework.llm.neighbors import TreeIndex, TreeLayout
from passagework.llm.vantage_tree import TreeSearch, build_tree
from tests.llm.corpora import add_extra_columns
from tests.support import create_df, table, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def find_neighbors_by_brute_force(vectors: dict, query_ids, k: int) -> list[tuple]:
    hits = []
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in zip(vectors, scores)
            if vec_id != query_id
        )[:k]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(hits)


def test_sample_vector_search_meets_recall_target(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table(sample_dir, "embeddings")
    }
    expected = find_neighbors_by_brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = collect_sorted_tuples(queries.tree_neighbors(spark, sample_dir))
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    true_positives = {(hit[0], *hit[2:]) for hit in actual} & {
        (hit[0], *hit[2:]) for hit in expected
    }
    assert len(true_positives) >= 0.9 * len(expected)


def test_large_norm_outliers_do_not_reduce_recall(spark, tmp_path):
    matrix = np.random.default_rng(0).normal(size=(10_000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[7::1000] *= 2
    matrix = matrix.astype(np.float32).astype(np.float64)
    vectors_df = create_df(VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = set()
    for query_id in range(0, len(matrix), 20):
        ranked_ids = np.argsort(-(matrix @ matrix[query_id]))
        expected.update(
            (query_id, vec_id)
            for vec_id in ranked_ids[ranked_ids != query_id][:20].tolist()
        )
    actual = collect_sorted_tuples(
        queries.tree_neighbors(spark, str(tmp_path)), "query_id", "vec_id"
    )
    recall = len(expected.intersection(actual)) / len(expected)
    assert recall == 1


def test_factor_one_is_exact_with_duplicate_vectors_and_varying_norms(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(900, 4)) * rng.lognormal(size=(900, 1))).astype(
        np.float32
    )
    matrix[::3] = 3 * matrix[1]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df(VECTORS_SCHEMA, list(vectors.items()))
    index = TreeIndex.build(
        vectors_df, TreeLayout(shard_values=400, min_shards=2, leaf_size=4)
    )
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    assert collect_sorted_tuples(
        index.search(queries_df, 5)
    ) == find_neighbors_by_brute_force(vectors, range(0, 900, 7), 5)
    assert 0 < index.recall(queries_df, 5, factor=1000) < 1


def test_larger_factor_compares_fewer_vectors():
    matrix = np.random.default_rng(0).normal(size=(8000, 6))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    (order, radii), comparison_counts, hits = build_tree(matrix, 16), [], []
    for factor in (1, 2):
        search = TreeSearch(order, matrix[order], radii, 16)
        query_ids, neighbor_ids, _ = search.run(
            np.arange(100), matrix[:100], 10, factor, skip_own=True
        )
        comparison_counts.append(search.comparisons)
        hits.append(set(zip(query_ids, neighbor_ids)))
    expected = find_neighbors_by_brute_force(dict(enumerate(matrix)), range(100), 10)
    assert hits[0] == {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    assert (
        2 * comparison_counts[1] < comparison_counts[0] < 100 * 8000 / 4
        and len(hits[0] & hits[1]) >= 900
    )


def test_invalid_vectors_are_ignored_and_ids_are_deduplicated(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2, 0]),
        (2, [9, 9]),
        (3, [-1, 0]),
        (None, [1, 1]),
    ]
    rows += [(4, [1, 1, 1]), (5, [2, 2, 2]), *enumerate(invalid_vectors, start=10)]
    input_df = add_extra_columns(
        create_df(VECTORS_SCHEMA, rows), "score", "dimension", "shard"
    )
    neighbors_df = TreeIndex.build(input_df).search(
        input_df.filter("vec_id NOT IN (2, 3, 5)"), k=9
    )
    assert collect_sorted_tuples(neighbors_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (4, 1, 5, 6.0),
    ]
    assert (
        TreeIndex.build(create_df(VECTORS_SCHEMA, [])).search(input_df, k=1).isEmpty()
    )
