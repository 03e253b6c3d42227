"""Exact searches of the vector index.

``queries`` has the columns ``(query_id, vector)``, and ``index`` has the index schema. Distances
are squared Euclidean unless stated otherwise, and ties are broken by the smaller id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.vectors import is_nonzero, squared_distance
from passagework.models.embedding import Embedder
from passagework.operators.nearest import knn_join, knn_join_tiled
from passagework.operators.scoring import DECIMALS, Selection
from passagework.operators.skew import bloom_prefilter
from passagework.sources.scratch import stage

DEFAULT_TOP_K = 3

HIT_COLUMNS = ["query_id", "rank", "id", "text", "distance"]

_PASSTHROUGH_COLUMNS = {
    "text": "chunk",
    "source": "metadata.source",
    "chunk_index": "metadata.chunk_index",
    "title": "metadata.title",
    "embeddings": "embeddings",
}


def questions_to_queries(questions: DataFrame, model: Embedder) -> DataFrame:
    """Embed ``(query_id, query)`` rows as query vectors, skipping null questions."""
    valid_questions = questions.select("query_id", "query").filter(
        F.col("query").isNotNull()
    )
    return model.embed(valid_questions, "query", "vector").select("query_id", "vector")


def select_entry_vectors(index: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the ``id`` and ``vector`` of index entries, plus columns to pass through to hits."""
    columns = (
        F.col(_PASSTHROUGH_COLUMNS[name]).alias(name) for name in passthrough_columns
    )
    return index.select("id", F.col("embeddings").alias("vector"), *columns)


def search_passages(
    queries: DataFrame, index: DataFrame, k: int = DEFAULT_TOP_K, with_text: bool = True
) -> DataFrame:
    """Return the ``k`` nearest entries per query: ``(query_id, rank, id, text, distance)``."""
    passthrough_columns = ["text"] if with_text else []
    return _select_hit_columns(
        knn_join(
            queries, select_entry_vectors(index, *passthrough_columns), Selection(k)
        )
    )


def search_passages_cosine(
    queries: DataFrame, index: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Like ``search_passages``, by cosine distance. Zero vectors have no direction and are skipped."""
    has_nonzero_vector = is_nonzero("vector")
    entries = select_entry_vectors(index, "text").filter(has_nonzero_vector)
    return _select_hit_columns(
        knn_join(queries.filter(has_nonzero_vector), entries, Selection(k, cosine=True))
    )


def search_passages_within_radius(
    queries: DataFrame, index: DataFrame, radius: float
) -> DataFrame:
    """Return all entries within ``radius`` of each query: ``(query_id, id, source, distance)``."""
    return knn_join(
        queries, select_entry_vectors(index, "source"), Selection(radius=radius)
    )


def search_passages_bulk(
    queries: DataFrame, index: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Like ``search_passages`` without the text column, for query sets known to be large."""
    return _select_hit_columns(
        knn_join_tiled(queries, select_entry_vectors(index), Selection(k))
    )


def search_passages_in_source(
    queries: DataFrame, index: DataFrame, k: int = DEFAULT_TOP_K, with_text: bool = True
) -> DataFrame:
    """Like ``search_passages``, restricted to the document in each query's ``source`` column."""
    passthrough_columns = ["text"] if with_text else []
    entries = bloom_prefilter(
        select_entry_vectors(index, "source", *passthrough_columns), queries, ["source"]
    )
    return _select_hit_columns(
        knn_join_tiled(queries, entries, Selection(k), scope="source")
    )


def search_passages_per_document(
    queries: DataFrame, index: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` nearest entries per query and document."""
    # Range partitioning co-locates a document's entries, so the scoring tasks emit few pairs,
    # while still splitting a document that is too large for one task.
    entries = select_entry_vectors(index, "source").filter(F.col("source").isNotNull())
    partitioned = entries.repartitionByRange("source", "id").sortWithinPartitions(
        "source"
    )
    hits = knn_join(queries, partitioned, Selection(k, k_per="source"))
    return hits.select("source", "query_id", "rank", "id", "distance")


def documents(
    queries: DataFrame, index: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` documents per query, each represented by its nearest entry."""
    entries = select_entry_vectors(index, "source", "title", "text").filter(
        F.col("source").isNotNull()
    )
    hits = knn_join(queries, entries, Selection(k, one_per="source"))
    return hits.select("query_id", "rank", "source", "id", "title", "text", "distance")


def search_passages_distinct(
    queries: DataFrame, index: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` nearest distinct texts, each with its count in the index as ``copies``."""
    entries = select_entry_vectors(index, "text").filter(F.col("text").isNotNull())
    hits = stage(knn_join(queries, entries, Selection(k, one_per="text")))
    text_counts = (
        bloom_prefilter(entries, hits, ["text"])
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
    )
    return hits.join(text_counts, "text").select(
        "query_id", "rank", "id", "distance", "text", "copies"
    )


def search_passages_with_context(
    queries: DataFrame, index: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the hits of ``search_passages`` with their previous and next chunks, if any."""
    position_keys = ["source", "chunk_index"]
    entries = select_entry_vectors(index, "text", *position_keys)
    hits = stage(knn_join(queries, entries, Selection(k)))

    adjacent_positions = (
        hits.select(F.col("id").alias("hit"), *position_keys)
        .dropna()
        .distinct()
        .withColumn("step", F.explode(F.lit([-1, 1])))
        .withColumn("chunk_index", F.try_add("chunk_index", "step"))
    )
    candidates = bloom_prefilter(entries, adjacent_positions, position_keys)
    texts = candidates.groupBy(position_keys).agg(F.min_by("text", "id").alias("text"))

    def get_text_at(offset: int) -> Column:
        return F.min(F.when(F.col("step") == offset, F.col("text")))

    context = (
        adjacent_positions.join(texts, position_keys)
        .groupBy(F.col("hit").alias("id"))
        .agg(get_text_at(-1).alias("text_before"), get_text_at(1).alias("text_after"))
    )
    with_context = hits.join(context, "id", "left")
    return with_context.select(
        "query_id", "rank", "id", *position_keys, "text_before", "text", "text_after"
    )


def search_passages_mmr(
    queries: DataFrame,
    index: DataFrame,
    k: int = DEFAULT_TOP_K,
    num_candidates: int = 20,
) -> DataFrame:
    """Select ``k`` diverse hits from the ``num_candidates`` nearest, ranked in selection order.

    This is maximal marginal relevance (Carbonell and Goldstein, 1998) with equal weights: each
    step minimizes distance to the query minus distance to the closest hit already selected.
    """
    candidates = knn_join(
        queries,
        select_entry_vectors(index, "text", "embeddings"),
        Selection(num_candidates),
    )
    candidate_struct = F.struct(
        F.col("distance").alias("score"),
        "id",
        "text",
        "distance",
        "embeddings",
        F.lit(None).cast("double").alias("gap"),
    )
    selected = F.col("pick")

    def update_min_distance(candidate: Column) -> Column:
        distance_to_selected = F.round(
            squared_distance(candidate.embeddings, selected.embeddings), DECIMALS
        )
        return candidate.withField("gap", F.least(candidate.gap, distance_to_selected))

    def update_score(candidate: Column) -> Column:
        return candidate.withField(
            "score", F.round(candidate.distance - candidate.gap, DECIMALS)
        )

    remaining = F.filter("pool", lambda candidate: candidate.id != selected.id)
    pools = candidates.groupBy("query_id").agg(
        F.collect_list(candidate_struct).alias("pool")
    )
    pools = pools.withColumn("picks", F.slice("pool", 1, 0))
    for _ in range(k):
        pools = pools.withColumn("pick", F.array_min("pool")).select(
            "query_id",
            F.transform(
                F.transform(remaining, update_min_distance), update_score
            ).alias("pool"),
            F.array_append("picks", selected).alias("picks"),
        )
    hits = pools.select(
        "query_id", F.posexplode(F.array_compact("picks")).alias("place", "pick")
    )
    return _select_hit_columns(
        hits.select("query_id", (F.col("place") + 1).alias("rank"), "pick.*")
    )


def _select_hit_columns(df: DataFrame) -> DataFrame:
    return df.select([name for name in HIT_COLUMNS if name in df.columns])
