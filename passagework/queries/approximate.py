"""Approximate nearest neighbor (ANN) search and index compression."""

from pyspark.sql import DataFrame, SparkSession

from passagework.models.compression import quantize
from passagework.operators.records import filter_indexable, newest_per_id
from passagework.operators.requests import rename_to_request_id, requests_to_queries
from passagework.operators.search import select_entry_vectors
from passagework.plans import approximate, index_upkeep
from passagework.plans.approximate import CellIndex
from passagework.queries.inputs import (
    DIMENSION,
    new_scratch_path,
    new_table,
    embed_standing_questions,
)
from passagework.sources.tables import read_spread, read_table


def knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three chunks for each request from a persisted ANN index."""
    return _search_requests(spark, data_dir, _build_cell_index(spark, data_dir))


def knn_approx_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ANN search after upserting the latest log records, without rebuilding the index."""
    cell_index = _build_cell_index(spark, data_dir)
    latest_records = newest_per_id(read_table(spark, data_dir, "chunk_log"))
    cell_index.upsert(select_entry_vectors(filter_indexable(latest_records, DIMENSION)))
    return _search_requests(spark, data_dir, cell_index)


def knn_approx_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ANN recall for the standing questions at three levels of search effort."""
    queries = embed_standing_questions(spark, data_dir)
    return approximate.evaluate_recall_by_effort(
        queries, _build_cell_index(spark, data_dir)
    )


def neighbor_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three approximate nearest neighbors for each indexed chunk."""
    return approximate.build_knn_graph(_entries(spark, data_dir), DIMENSION)


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three similar documents for each indexed document."""
    return approximate.build_document_knn_graph(
        read_table(spark, data_dir, "vector_index"), DIMENSION
    )


def index_cells_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index clustered into 64 cells; return each entry's cell and centroid distance."""
    cell_index = CellIndex(spark, new_scratch_path(spark, "cells"), DIMENSION)
    cell_index.build(_entries(spark, data_dir), cells=64, least_error=True)
    return cell_index.centre_distances()


def index_quantize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the indexed vectors to one byte per dimension and store them."""
    quantized = new_table(spark, "quantized")
    quantized.replace(quantize(_entries(spark, data_dir)))
    return quantized.read()


def product_codes_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store eight one-byte product quantization codes per vector; return codes and decoded vectors."""
    codebooks = new_table(spark, "codebooks")
    codes = new_table(spark, "codes")
    index = read_spread(spark, data_dir, "vector_index")
    quantizer = index_upkeep.store_product_codes(index, DIMENSION, codebooks, codes)
    return quantizer.decode(codes.read())


def vector_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the indexed vectors onto their top 16 principal components."""
    index = read_table(spark, data_dir, "vector_index")
    return index_upkeep.reduce_vectors(
        index, DIMENSION, 16, new_table(spark, "projection")
    )


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_entry_vectors(read_table(spark, data_dir, "vector_index"))


def _build_cell_index(spark: SparkSession, data_dir: str) -> CellIndex:
    cell_index = CellIndex(spark, new_scratch_path(spark, "cells"), DIMENSION)
    cell_index.build(_entries(spark, data_dir))
    return cell_index


def _search_requests(
    spark: SparkSession, data_dir: str, cell_index: CellIndex
) -> DataFrame:
    queries = requests_to_queries(
        read_table(spark, data_dir, "search_requests"), DIMENSION
    )
    return rename_to_request_id(
        cell_index.search(queries).select("query_id", "rank", "id", "distance")
    )
