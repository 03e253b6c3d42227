"""Test approximate search and vector compression against brute-force pairwise distances."""

from collections import defaultdict

import numpy as np
import pytest

from passagework import schemas
from passagework.models import kmeans
from passagework.models.compression import ProductQuantizer, Projection
from passagework.operators.requests import rename_to_request_id, requests_to_queries
from passagework.plans.approximate import CellIndex, build_knn_graph
from passagework.queries import (
    approximate,
    embeddings_sql,
    index_sql,
    search_sql,
    streams,
)
from passagework.queries.shared_sql import usable
from passagework.sources.tables import read_table
from passagework.streaming.replay import replay
from passagework.streaming.searching import (
    RequestOutputs,
    RequestSearcher,
    answer_streaming_requests,
)
from tests.support import (
    NOON,
    assert_same_rows,
    create_df,
    run_sql,
    make_result_fixture,
    list_data_files,
    table,
    collect_sorted_tuples,
)

Vectors = dict[object, np.ndarray]


def load_vectors(data_dir: str, sql: str) -> Vectors:
    keys, vectors = run_sql(data_dir, sql).to_pydict().values()
    return dict(zip(keys, map(np.array, vectors)))


def load_request_vectors(data_dir: str, condition: str = "true") -> Vectors:
    return load_vectors(
        data_dir,
        f"SELECT request_id, query_embedding FROM search_requests "
        f"WHERE {condition} AND {usable('query_embedding')}",
    )


@pytest.fixture
def indexed(data_dir) -> Vectors:
    return load_vectors(data_dir, "SELECT id, embeddings FROM vector_index ORDER BY id")


def recall(
    hits: list[tuple], queries: Vectors, entries: Vectors, others_only=False
) -> float:
    """Return recall@3 for sorted ``(query, rank, id, distance)`` hits.

    Also assert that each query has three distinct hits with correct distances, nearest first.
    """
    hits_by_query = defaultdict(list)
    for query, rank, entry_id, distance in hits:
        assert rank == len(hits_by_query[query]) + 1 and not (
            others_only and entry_id == query
        )
        assert distance == pytest.approx(
            ((queries[query] - entries[entry_id]) ** 2).sum(), abs=6e-7
        )
        hits_by_query[query].append((distance, entry_id))
    assert hits_by_query.keys() == queries.keys()
    matrix = np.array(list(entries.values()))
    num_correct = 0
    for query, neighbours in hits_by_query.items():
        assert len(set(neighbours)) == 3 and neighbours == sorted(neighbours)
        kth_distance = np.sort(((matrix - queries[query]) ** 2).sum(axis=1))[
            2 + others_only
        ]
        num_correct += sum(
            distance <= kth_distance + 5e-7 for distance, _ in neighbours
        )
    return num_correct / len(hits)


def sum_squared_deviations(matrix: np.ndarray) -> float:
    return ((matrix - matrix.mean(axis=0)) ** 2).sum()


@make_result_fixture(approximate.knn_approx)
def test_knn_approx_meets_recall_target(result, data_dir, indexed):
    hits = collect_sorted_tuples(result)
    assert recall(hits, load_request_vectors(data_dir), indexed) >= 0.9


@make_result_fixture(approximate.knn_approx_after_upsert)
def test_knn_approx_meets_recall_target_after_upsert(result, data_dir):
    entries = load_vectors(
        data_dir, f"SELECT id, embeddings FROM ({index_sql.REFRESHED_INDEX})"
    )
    hits = collect_sorted_tuples(result)
    assert recall(hits, load_request_vectors(data_dir), entries) >= 0.9


@make_result_fixture(streams.stream_answer_requests)
def test_streaming_search_returns_nearest_neighbours(result, data_dir, indexed):
    unscoped_vectors = load_request_vectors(data_dir, "source IS NULL")
    is_scoped = ~result.request_id.isin(*unscoped_vectors)
    assert_same_rows(
        result.filter(is_scoped), run_sql(data_dir, search_sql.SCOPED_REQUEST_HITS)
    )
    assert (
        recall(
            collect_sorted_tuples(result.filter(~is_scoped).drop("text")),
            unscoped_vectors,
            indexed,
        )
        >= 0.9
    )


def test_hits_are_deterministic_across_batches_and_restarts(
    spark, sample_dir, tmp_path
):
    vectors = np.random.default_rng(0).normal(0, 1 / 8, (2000, 64)).tolist()
    rows = [
        (request_id, NOON, None, None, vector)
        for request_id, vector in enumerate(vectors)
    ]
    requests = create_df(schemas.SEARCH_REQUESTS, rows)

    def create_searcher() -> RequestSearcher:
        cell_index = CellIndex(spark, str(tmp_path / "cells"), 64)
        return RequestSearcher(
            read_table(spark, sample_dir, "vector_index"), cell_index
        )

    outputs = RequestOutputs.under(spark, str(tmp_path))
    replay(
        requests,
        lambda *stream_args: answer_streaming_requests(
            *stream_args, create_searcher(), outputs
        ),
    )
    batch_hits = create_searcher().hits(requests_to_queries(requests, 64, "source"))
    assert_same_rows(outputs.hits.read(), rename_to_request_id(batch_hits))


@make_result_fixture(approximate.knn_approx_recall)
def test_recall_increases_with_search_effort(result, data_dir, indexed):
    questions_sql = (
        f"SELECT * FROM ({embeddings_sql.QUESTION_VECTORS}) WHERE embedding IS NOT NULL"
    )
    questions = load_vectors(data_dir, questions_sql)
    correct_counts = defaultdict(list)
    for query, effort, ids, kth_distance, num_correct in collect_sorted_tuples(result):
        distances = {
            entry_id: round(((v - questions[query]) ** 2).sum(), 6)
            for entry_id, v in indexed.items()
        }
        assert (
            kth_distance == sorted(distances.values())[2]
            and effort == len(correct_counts[query]) + 1
        )
        assert len(set(ids)) == 3 and ids == sorted(
            ids, key=lambda entry_id: (distances[entry_id], entry_id)
        )
        assert num_correct == sum(
            distances[entry_id] <= kth_distance for entry_id in ids
        )
        correct_counts[query].append(num_correct)
    assert correct_counts.keys() == questions.keys()
    assert all(counts == sorted(counts) for counts in correct_counts.values())
    assert np.mean([counts[2] for counts in correct_counts.values()]) >= 0.9 * 3


@make_result_fixture(approximate.neighbor_graph)
def test_chunk_knn_graph_meets_recall_target(result, indexed):
    edges = collect_sorted_tuples(result)
    assert recall(edges, indexed, indexed, others_only=True) >= 0.9


@make_result_fixture(approximate.related_documents)
def test_related_documents_use_mean_embeddings(result, data_dir):
    embeddings_by_source = defaultdict(list)
    for row in table(data_dir, "vector_index"):
        embeddings_by_source[(row["metadata"] or {}).get("source")].append(
            row["embeddings"]
        )
    means = {
        source: np.mean(vectors, axis=0)
        for source, vectors in embeddings_by_source.items()
        if source is not None
    }
    edges = collect_sorted_tuples(result)
    assert all(edge[2] == len(embeddings_by_source[edge[0]]) for edge in edges)
    assert (
        recall([edge[:2] + edge[3:] for edge in edges], means, means, others_only=True)
        >= 0.9
    )


def generate_points(count: int, seed: int) -> Vectors:
    """Generate random points where every third point duplicates the first."""
    matrix = (
        np.random.default_rng(seed)
        .normal(size=(count, 4))
        .astype(np.float32)
        .astype(float)
    )
    matrix[::3] = matrix[0]
    return {f"p{i}": row for i, row in enumerate(matrix)}


def create_vectors_df(vectors: Vectors, key_col: str = "id"):
    return create_df(
        f"{key_col} string, vector array<float>",
        [(k, list(v)) for k, v in vectors.items()],
    )


def test_probing_all_cells_is_exact_and_upsert_preserves_centroids(spark, tmp_path):
    entries = generate_points(900, 1)
    updates = generate_points(30, 2)
    queries = generate_points(50, 1) | generate_points(40, 3)
    index = CellIndex(spark, str(tmp_path), 4)
    index.build(create_vectors_df(entries))
    centroids = collect_sorted_tuples(index.centres.read(), "cell", "centre")
    index.upsert(create_vectors_df(updates))
    assert collect_sorted_tuples(index.centres.read(), "cell", "centre") == centroids
    cells = index.open()
    queries_df = create_vectors_df(queries, "query")
    recalls = [
        recall(
            collect_sorted_tuples(hits, "query", "rank", "id", "distance"),
            queries,
            entries | updates,
        )
        for hits in (cells.search(queries_df, 3, probes) for probes in (1, 1000))
    ]
    assert recalls[0] < recalls[1] == 1
    assert (
        1
        < index.calibrate(queries_df, recall=1)
        == CellIndex(spark, str(tmp_path), 4).probes
    )
    assert_same_rows(index.search(queries_df), cells.search(queries_df, 3, 1000))


def test_search_and_upsert_skip_unrelated_cells(spark, tmp_path):
    entries = generate_points(900, 1)
    index = CellIndex(spark, str(tmp_path), 4)
    index.build(create_vectors_df(entries), cells=12, probes=1)
    files_before = set(list_data_files(index.entries))
    index.upsert(create_vectors_df({"new": entries["p1"]}))
    unchanged_files = files_before & set(list_data_files(index.entries))
    assert len(unchanged_files) == len(files_before) - 1 > 3
    # Corrupt the other cells' files so that the search fails if it reads any of them.
    for file in unchanged_files:
        file.write_bytes(b"corrupt")
    hits = index.search(create_vectors_df({"asked": entries["p1"]}, "query"), k=2)
    assert collect_sorted_tuples(hits, "id", "distance") == [("new", 0), ("p1", 0)]


def test_kmeans_warns_when_not_converged(spark):
    with pytest.warns(kmeans.ConvergenceWarning):
        kmeans.refine_centres(
            create_vectors_df(generate_points(300, 1)),
            9 + np.eye(4),
            tolerance=0,
            max_passes=1,
        )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_knn_graph_is_complete_for_small_inputs(spark, count):
    assert build_knn_graph(
        create_vectors_df(generate_points(5, 1)).limit(count), 4
    ).count() == count * (count - 1)


@make_result_fixture(approximate.index_cells_train)
def test_cell_training_converges(result, indexed):
    ids, cells, distances = zip(*collect_sorted_tuples(result))
    matrix, cells = np.array(list(indexed.values())), np.array(cells)
    centroids = {cell: matrix[cells == cell].mean(axis=0) for cell in set(cells)}
    centroid_distances = {
        cell: ((matrix - centroid) ** 2).sum(axis=1)
        for cell, centroid in centroids.items()
    }
    assert list(ids) == list(indexed) and set(cells) <= set(range(64))
    assert distances == pytest.approx(
        [centroid_distances[cell][i] for i, cell in enumerate(cells)], abs=1e-9
    )
    assert (
        np.min(list(centroid_distances.values()), axis=0).sum()
        >= 0.98 * sum(distances) - 1e-9
    )
    assert sum(distances) <= 0.8 * sum_squared_deviations(matrix)
    assert len(set(zip(map(tuple, matrix), cells))) == len(set(map(tuple, matrix)))


@make_result_fixture(approximate.index_quantize)
def test_quantization_error_is_within_half_a_step(result, indexed):
    rows = collect_sorted_tuples(result)
    assert [row[0] for row in rows] == list(indexed)
    for entry_id, step, codes in rows:
        assert step == np.abs(indexed[entry_id]).max() / 127
        assert max(map(abs, codes)) == 127 * (step > 0)
        assert np.abs(np.array(codes) * step - indexed[entry_id]).max() <= 0.501 * step


@make_result_fixture(approximate.product_codes_train)
def test_product_quantizer_assigns_nearest_codewords(result, indexed):
    rows = collect_sorted_tuples(result)
    _, codes, decoded = map(np.array, zip(*rows))
    matrix = np.array(list(indexed.values()))
    assert ((matrix - decoded) ** 2).sum() <= 0.4 * sum_squared_deviations(matrix)
    for subspace_codes, subvectors, codewords in zip(
        codes.T, np.hsplit(matrix, 8), np.hsplit(decoded, 8)
    ):
        unique_codes, first_idx, inverse_idx = np.unique(
            subspace_codes, return_index=True, return_inverse=True
        )
        assert (
            0 <= unique_codes.min()
            and unique_codes.max() < 256
            and (codewords[first_idx][inverse_idx] == codewords).all()
        )
        distances = ((subvectors[:, None] - codewords[first_idx]) ** 2).sum(axis=2)
        assert ((subvectors - codewords) ** 2).sum(axis=1) == pytest.approx(
            distances.min(axis=1), abs=1e-12
        )


@make_result_fixture(approximate.vector_reduce)
def test_projection_retains_maximum_variance(result, indexed):
    _, reduced, residual = map(np.array, zip(*collect_sorted_tuples(result)))
    matrix = np.array(list(indexed.values()))
    centred = matrix - matrix.mean(axis=0)
    assert reduced.mean(axis=0) == pytest.approx(np.zeros(16), abs=1e-9)
    assert (reduced**2).sum(axis=1) + residual == pytest.approx(
        (centred**2).sum(axis=1)
    )
    assert sum_squared_deviations(reduced) == pytest.approx(
        (np.linalg.svdvals(centred)[:16] ** 2).sum()
    )


def test_compression_models_round_trip_through_tables(spark):
    entries = create_vectors_df(generate_points(40, 1))
    projection = Projection.fit(entries, 4, 2)
    quantizer = ProductQuantizer.fit(entries, 4, 2)
    loaded_projection = Projection.from_table(projection.to_table(spark))
    assert_same_rows(loaded_projection.project(entries), projection.project(entries))
    loaded_quantizer = ProductQuantizer.from_table(quantizer.to_table(spark))
    decoded = loaded_quantizer.decode(quantizer.encode(entries))
    assert collect_sorted_tuples(decoded, "id", "decoded") == collect_sorted_tuples(
        entries
    )
