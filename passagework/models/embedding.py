"""Text embedding models. Chunks and questions are embedded through the same interface."""

import hashlib
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.arrow import to_matrix, to_vectors, normalize_rows
from passagework.functions.slicing import sliced_udf
from passagework.functions.text import digest, tokens
from passagework.functions.vectors import norm, vector_sum
from passagework.operators.skew import salted_join
from passagework.sources.scratch import stage

# 128 MB of single-precision weights.
MAX_BROADCAST_WEIGHTS = 1 << 25


class Embedder(Protocol):
    """The embedding model interface used by the jobs."""

    dimension: int

    def embed(self, df: DataFrame, text: str, vector: str) -> DataFrame:
        """Add the ``array<float>`` column ``vector``, null exactly where ``text`` is null."""


class TokenVectorModel:
    """Embeds a text as the L2-normalized sum of its in-vocabulary token vectors.

    ``weights`` has one ``(token, vector)`` row per lowercase word. A text with no in-vocabulary
    tokens gets the zero vector. The weights are broadcast if they hold at most ``max_broadcast``
    values; otherwise they are joined to the tokens.
    """

    def __init__(
        self,
        weights: DataFrame,
        dimension: int,
        max_broadcast: int = MAX_BROADCAST_WEIGHTS,
    ):
        self.dimension = dimension
        self._weights = weights.select("token", "vector")
        self._shared = None
        max_tokens = max_broadcast // dimension
        table = self._weights.limit(max_tokens + 1).toArrow()
        if table.num_rows <= max_tokens:
            weights_by_dim = np.ascontiguousarray(
                to_matrix(table["vector"], dimension).T
            )
            vocabulary = table["token"].combine_chunks()
            self._shared = weights.sparkSession.sparkContext.broadcast(
                (vocabulary, weights_by_dim)
            )

    def embed(self, df: DataFrame, text: str, vector: str) -> DataFrame:
        weights_bc = self._shared
        if weights_bc is None:
            return self._embed_by_join(df, text, vector)

        def sum_token_vectors(texts: pa.Array) -> pa.Array:
            return _to_unit_embeddings(
                _sum_token_vectors(texts, *weights_bc.value), texts
            )

        return df.withColumn(
            vector, sliced_udf(sum_token_vectors, "array<float>")(text)
        )

    def _embed_by_join(self, df: DataFrame, text: str, vector: str) -> DataFrame:
        keyed = stage(
            df.withColumns(
                {"_text": digest(text), "_row": F.monotonically_increasing_id()}
            )
        )
        texts = keyed.select("_text", text).distinct()
        words = texts.select("_text", F.explode(tokens(text)).alias("token"))
        token_counts = words.groupBy("_text", "token").count()
        token_vectors = salted_join(
            token_counts, self._weights, "token", spread_by=["_text"]
        )
        weighted = F.transform(
            "vector", lambda value: value.cast("double") * F.col("count")
        )
        sums = (
            token_vectors.select("_text", weighted.alias("vector"))
            .groupBy("_text")
            .agg(vector_sum("vector", self.dimension).alias("_sum"))
            .withColumn("_length", norm("_sum"))
        )
        normalized = F.transform("_sum", lambda value: value / F.col("_length"))
        zeros = F.array_repeat(F.lit(0.0), self.dimension)
        embedding = F.when(F.col("_length") > 0, normalized).when(
            F.col(text).isNotNull(), zeros
        )
        joined = salted_join(keyed, sums, "_text", "left", spread_by=["_row"])
        embedded = joined.withColumn(vector, embedding.cast("array<float>"))
        return embedded.drop("_text", "_row", "_sum", "_length")


class HashingModel:
    """Signed feature hashing (Weinberger et al., 2009), which needs no weights.

    The vectors capture lexical overlap, not semantic similarity. The first byte of a token's MD5
    digest determines its bucket, and the second byte determines its sign.
    """

    def __init__(self, dimension: int = 64):
        if not 1 <= dimension <= 256:
            raise ValueError(f"the dimension must be from 1 to 256, not {dimension}")
        self.dimension = dimension

    def embed(self, df: DataFrame, text: str, vector: str) -> DataFrame:
        dimension = self.dimension

        def hash_tokens(texts: pa.Array) -> pa.Array:
            words, row_indices = batch_tokens(texts)
            encoded = words.cast(pa.binary()).dictionary_encode()
            digests = b"".join(
                hashlib.md5(word, usedforsecurity=False).digest()
                for word in encoded.dictionary.to_numpy(zero_copy_only=False)
            )
            hashes = (
                np.frombuffer(digests, np.uint8).reshape(-1, 16)[:, :2].astype(np.intp)
            )
            buckets = hashes[:, 0] % dimension
            signs = 1.0 - 2 * (hashes[:, 1] % 2)
            token_ids = np.asarray(encoded.indices)
            flat_indices = row_indices * dimension + buckets[token_ids]
            sums = np.bincount(
                flat_indices, signs[token_ids], minlength=len(texts) * dimension
            )
            return _to_unit_embeddings(sums.reshape(len(texts), dimension), texts)

        return df.withColumn(vector, sliced_udf(hash_tokens, "array<float>")(text))


def batch_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize a batch like ``functions.text.tokens``; return the tokens and their row indices."""
    # Arrow's lowercasing lacks the Unicode rules for final sigma and dotted I.
    strings = texts.to_numpy(zero_copy_only=False)
    lowered = pa.array([text and text.lower() for text in strings], pa.string())
    token_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(lowered, r"[^\pL ]+", " ")
    )
    words = pc.list_flatten(token_lists)
    row_indices = pc.list_parent_indices(token_lists)
    is_nonempty = pc.not_equal(words, "")
    return words.filter(is_nonempty), np.asarray(row_indices.filter(is_nonempty))


def _sum_token_vectors(
    texts: pa.Array, vocabulary: pa.Array, weights_by_dim: np.ndarray
) -> np.ndarray:
    words, row_indices = batch_tokens(texts)
    token_ids = pc.index_in(words, value_set=vocabulary)
    rows, offsets = np.unique(
        row_indices[np.asarray(token_ids.is_valid())], return_index=True
    )
    valid_ids = np.asarray(token_ids.drop_null()).astype(np.intp)
    sums = np.zeros((len(texts), len(weights_by_dim)))
    for dim, weights in enumerate(weights_by_dim):
        sums[rows, dim] = np.add.reduceat(
            weights[valid_ids].astype(np.float64), offsets
        )
    return sums


def _to_unit_embeddings(sums: np.ndarray, texts: pa.Array) -> pa.Array:
    return to_vectors(normalize_rows(sums).astype(np.float32), nulls=texts.is_null())
