"""Word vectors trained on the corpus with latent semantic analysis (Deerwester et al., 1990).

Words that co-occur in chunks get similar vectors. The leading singular vectors of the TF-IDF
matrix are found by subspace iteration (Halko et al., 2011): each pass sums word vectors by chunk,
then chunk vectors by word, so word pairs are never materialized. The basis is a DataFrame with
one row per word, and only its small Gram matrix is collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.arrow import to_matrix, to_vectors
from passagework.functions.text import tokens
from passagework.functions.vectors import vector_sum
from passagework.models.moments import sum_statistic
from passagework.sources.scratch import Scratch, stage

MAX_BROADCAST_VALUES = 1 << 22


def learn_word_vectors(
    texts: DataFrame,
    text: str,
    dimension: int = 64,
    passes: int = 4,
    max_broadcast: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Return one ``(token, chunks, vector)`` row per word, usable as ``TokenVectorModel`` weights.

    Texts are deduplicated so that boilerplate does not bias the vectors. The most frequent words
    use a broadcast join, capped at ``max_broadcast`` vector values, and the rest use a regular
    join. This split does not affect the result.
    """
    with Scratch(texts.sparkSession) as scratch:
        unique_texts = texts.select(text).dropna().distinct()
        bag = F.array_distinct(tokens(text)).alias("tokens")
        bags = scratch.stage(
            unique_texts.select(F.monotonically_increasing_id().alias("bag"), bag)
        )
        postings = bags.select("bag", F.explode("tokens").alias("token"))
        doc_frequencies = postings.groupBy("token").agg(F.count("*").alias("chunks"))
        vocab = scratch.stage(doc_frequencies)
        # Few enough words can exceed this threshold that their vectors fit the broadcast limit.
        num_postings = vocab.agg(F.sum("chunks")).first()[0] or 0
        is_frequent = F.col("chunks") > num_postings * dimension / max_broadcast
        idf = F.log((bags.count() + 1) / F.col("chunks"))

        dims = F.sequence(F.lit(1), F.lit(dimension))
        random_vector = F.transform(
            dims, lambda dim: F.xxhash64("token", dim) / 2.0**63
        )
        basis = vocab.withColumn("vector", random_vector)
        for _ in range(passes):
            weighted = basis.withColumns(
                {"vector": _scale_vector(idf), "square": idf**2}
            )
            frequent = F.broadcast(weighted.filter(is_frequent))
            rare_postings = postings.join(
                F.broadcast(vocab.filter(is_frequent)), "token", "left_anti"
            )
            terms = postings.join(frequent, "token").union(
                rare_postings.join(weighted, "token")
            )
            bag_sums = terms.groupBy("bag").agg(
                vector_sum("vector", dimension).alias("vector"),
                F.sum("square").alias("square"),
            )
            scaled = bag_sums.select(
                "bag", _scale_vector(1 / F.col("square")).alias("vector")
            )
            exploded = bags.join(scaled, "bag").select(
                F.explode("tokens").alias("token"), "vector"
            )
            word_sums = exploded.groupBy("token").agg(
                F.count("*").alias("chunks"),
                vector_sum("vector", dimension).alias("vector"),
            )
            product = scratch.stage(word_sums.withColumn("vector", _scale_vector(idf)))
            basis = _orthonormalize(product, dimension)
        return stage(
            basis.withColumn("vector", _scale_vector(idf).cast("array<float>"))
        )


def _scale_vector(factor: Column) -> Column:
    return F.transform("vector", lambda value: value * factor)


def _orthonormalize(basis: DataFrame, dimension: int) -> DataFrame:
    """Orthonormalize the columns, preserving their span. Columns beyond the rank become zero."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["vector"], dimension)
        return matrix.T @ matrix

    gram = sum_statistic(
        basis.select("vector"), compute_gram_matrix, (dimension, dimension)
    )
    eigvecs, eigvals, _ = np.linalg.svd(gram, hermitian=True)
    whitening = eigvecs / np.sqrt(
        np.where(eigvals > 1e-12 * eigvals[0], eigvals, np.inf)
    )

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        return to_vectors(to_matrix(vectors, dimension) @ whitening)

    return basis.withColumn("vector", whiten("vector"))
