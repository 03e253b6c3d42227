"""Reuse or recompute the embeddings of an existing index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.text import digest
from passagework.models.embedding import Embedder
from passagework.operators.skew import salted_join
from passagework.sources.scratch import stage


def embed_or_reuse(chunks: DataFrame, index: DataFrame, model: Embedder) -> DataFrame:
    """Add ``embeddings`` to chunks, and a ``reused`` flag for exact text matches in the index.

    Reused vectors come from the matching entry with the smallest id. Only new texts are embedded.
    """
    stored_embeddings = (
        index.filter(F.col("chunk").isNotNull())
        .groupBy(digest("chunk").alias("_digest"))
        .agg(F.min_by("embeddings", "id").alias("_stored"))
    )
    keyed = stage(chunks.withColumn("_digest", digest("chunk")))
    joined = salted_join(
        keyed, stored_embeddings, "_digest", "left", spread_by=["path", "chunk_index"]
    )
    is_reused = F.col("_stored").isNotNull()
    flagged = joined.withColumns(
        {"reused": is_reused, "_new": F.when(~is_reused, F.col("chunk"))}
    )
    embedded = model.embed(flagged, "_new", "embeddings")
    merged = embedded.withColumn("embeddings", F.coalesce("_stored", "embeddings"))
    return merged.drop("_digest", "_stored", "_new")


def reembed_entries(index: DataFrame, model: Embedder) -> DataFrame:
    """Re-embed index entries with ``model``, dropping those with null text."""
    texts = index.filter(F.col("chunk").isNotNull()).drop("embeddings")
    return model.embed(texts, "chunk", "embeddings")
