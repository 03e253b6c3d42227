"""Byte-level BPE tokenization of a corpus, with long texts encoded in overlapping chunks.

Chunks are split into pre-tokens (pieces) in parallel. A chunk may start mid-piece, but its piece
boundaries soon realign with those of the previous chunk, which overlaps it. The first shared
boundary is their sync point, after which both chunks split identically. Each chunk encodes the
pieces between its two sync points, and the token ids are concatenated in chunk order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passagework.llm.arrays import as_structs, lengths_to_offsets
from passagework.llm.frames import (
    BroadcastValue,
    sliced_udf,
    text_column,
    with_struct_fields,
)
from passagework.llm.vocabulary import Vocabulary
from passagework.operators.skew import unique_column_name
from passagework.sources.scratch import stage

_SCAN_SCHEMA = "pieces array<string>, head array<int>, tail array<int>, before_tail int"
_ROUND_TRIP_SCHEMA = "token_ids array<int>, n_tokens bigint, lossless boolean"

# The last pieces of a truncated chunk may differ from those of the full text. Three boundaries are
# unreliable: the chunk end, the start of the truncated piece, and the start of the whitespace or
# apostrophe before it.
_UNSTABLE_BOUNDARIES = 3


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunk stride (``size``) and extra ``overlap``, in characters. Neither affects the token ids."""

    size: int = 1 << 15
    overlap: int = 256

    def __post_init__(self):
        if not 0 < self.overlap <= self.size:
            raise ValueError("the overlap must be positive and at most the size")

    def cut(self, texts: pa.Array) -> pa.ListArray:
        def chunk_text(text: str) -> list[str]:
            starts = range(0, max(len(text) - self.overlap, 1), self.size)
            return [text[start : start + self.size + self.overlap] for start in starts]

        return pa.array(
            [chunk_text(text or "") for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    def boundaries(self, pieces: pa.ListArray) -> pa.StructArray:
        """Return the piece boundaries in each chunk's two overlaps, relative to the overlap start."""
        heads, tails, tail_starts = [], [], []
        for chunk_pieces in pieces:
            offsets = lengths_to_offsets(
                np.asarray(pc.utf8_length(chunk_pieces.values))
            )
            tail_starts.append(tail_start := int(offsets.searchsorted(self.size)))
            heads.append(offsets[offsets < self.overlap].tolist())
            tails.append(
                (offsets[tail_start:-_UNSTABLE_BOUNDARIES] - self.size).tolist()
            )
        return as_structs(
            pieces=pieces,
            head=pa.array(heads, pa.list_(pa.int32())),
            tail=pa.array(tails, pa.list_(pa.int32())),
            before_tail=pa.array(tail_starts, pa.int32()),
        )


class Tokenizer:
    """Encodes and decodes text using a vocabulary broadcast once to each executor."""

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: Vocabulary,
        chunking: ChunkingSettings = ChunkingSettings(),
    ):
        vocab_bc = BroadcastValue(spark, vocabulary)
        self._chunking = chunking
        # Mark as nondeterministic, or Spark re-encodes the text for each expression that uses the ids.
        self._encode_text = sliced_udf(
            lambda texts: vocab_bc.value.encode(vocab_bc.value.split(texts)),
            "array<int>",
        ).asNondeterministic()
        self._round_trip = sliced_udf(
            lambda texts, is_valid_utf8: _round_trip(
                vocab_bc.value, texts, is_valid_utf8
            ),
            _ROUND_TRIP_SCHEMA,
        ).asNondeterministic()
        self._encode_pieces = sliced_udf(
            lambda pieces: vocab_bc.value.encode(pieces), "array<int>"
        )
        self._scan = sliced_udf(
            lambda texts: chunking.boundaries(vocab_bc.value.split(texts)), _SCAN_SCHEMA
        )
        self._decode = sliced_udf(lambda ids: vocab_bc.value.decode(ids), "binary")

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add ``token_ids``, identical to the result of encoding each ``text`` without chunking.

        Special tokens are treated as plain text. Null or empty text yields no ids. All rows are
        returned, including duplicates, and other columns do not affect the result. Texts that fit
        in a single chunk are not shuffled.
        """
        short_docs, long_docs = self._encode_long(documents)
        return short_docs.withColumn(
            "token_ids", self._encode_text(text_column())
        ).union(long_docs)

    def encode_checked(self, documents: DataFrame) -> DataFrame:
        """Like ``encode``, but also add ``n_tokens`` and ``lossless`` (whether the text round-trips).

        This uses one Python worker per task, whereas ``encode`` followed by ``decode`` uses two.
        """
        original = F.coalesce(F.col("text").cast("string"), F.lit(""))
        short_docs, long_docs = self._encode_long(documents)
        short_docs = with_struct_fields(
            short_docs, self._round_trip(text_column(), F.is_valid_utf8(original))
        )
        long_docs = long_docs.withColumn("n_tokens", F.size("token_ids").cast("long"))
        return short_docs.union(
            long_docs.withColumn("lossless", self.decode() == original.cast("binary"))
        )

    def decode(self, ids: Column | str = "token_ids") -> Column:
        """Decode token ids to bytes (empty for null). A partial sequence may not be valid UTF-8."""
        return self._decode(ids)

    def _encode_long(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return single-chunk documents unchanged, and multi-chunk documents with ``token_ids``."""
        text = text_column()
        max_chunk_length = self._chunking.size + self._chunking.overlap
        is_long = F.coalesce(F.length(text), F.lit(0)) > max_chunk_length
        key_col = unique_column_name(documents, "_text")
        ids_col = unique_column_name(documents, "_ids")
        long_docs = documents.filter(is_long).withColumn(key_col, F.sha2(text, 256))
        encoded = self._encode_in_chunks(
            long_docs.select(F.col(key_col).alias("key"), text.alias("text"))
        )
        joined = long_docs.join(encoded.toDF(key_col, ids_col), key_col).withColumn(
            "token_ids", F.col(ids_col)
        )
        return documents.filter(~is_long), joined.drop(key_col, ids_col)

    def _encode_in_chunks(self, texts: DataFrame) -> DataFrame:
        """Encode each distinct ``(key, text)`` in chunks and return ``(key, ids)``."""
        exploded = F.posexplode(sliced_udf(self._chunking.cut, "array<string>")("text"))
        chunks = texts.select("key", exploded.alias("number", "chunk")).distinct()
        scanned = chunks.select("key", "number", self._scan("chunk").alias("scan"))
        scanned = stage(scanned.select("key", "number", "scan.*"), large_rows=True)
        with_bounds = scanned.join(
            _resolve_chunk_boundaries(scanned), ["key", "number"]
        )

        piece_count = F.coalesce("end_piece", F.size("pieces")) - F.col("first_piece")
        ids = self._encode_pieces(
            F.slice("pieces", F.col("first_piece") + 1, piece_count)
        ).alias("ids")
        encoded_chunks = with_bounds.filter("in_step").select("key", "number", ids)

        # A piece spanning an entire overlap leaves no sync point. Encode the remaining text unchunked.
        chunk_pieces = F.slice("pieces", F.col("first_piece") + 1, F.size("pieces"))
        chunk_text = F.array_join(chunk_pieces, "")
        overlap = F.when(F.col("is_last"), 0).otherwise(self._chunking.overlap)
        unaligned = with_bounds.filter(~F.col("in_step")).select(
            "key",
            "number",
            F.left(chunk_text, F.length(chunk_text) - overlap).alias("text"),
        )
        remainders = unaligned.groupBy("key").agg(
            F.min("number").alias("number"),
            F.array_join(_collect_in_order("text"), "").alias("text"),
        )
        encoded_chunks = encoded_chunks.union(
            remainders.select("key", "number", self._encode_text("text"))
        )
        encoded_texts = encoded_chunks.groupBy("key").agg(
            F.flatten(_collect_in_order("ids")).alias("ids")
        )
        return stage(encoded_texts, large_rows=True)


def _round_trip(
    vocabulary: Vocabulary, texts: pa.Array, is_valid_utf8: pa.Array
) -> pa.StructArray:
    """Encode and verify by decoding. Invalid UTF-8 has lost bytes upstream, so is never lossless."""
    ids = vocabulary.encode(vocabulary.split(texts))
    matches_input = pc.equal(
        vocabulary.decode(ids), texts.fill_null("").cast(pa.binary())
    )
    return as_structs(
        token_ids=ids,
        n_tokens=pc.list_value_length(ids).cast(pa.int64()),
        lossless=pc.and_(matches_input, is_valid_utf8),
    )


def _resolve_chunk_boundaries(scanned: DataFrame) -> DataFrame:
    """Compute each chunk's piece range, and whether all sync points up to its end were found."""
    window = Window.partitionBy("key").orderBy("number")
    paired = scanned.drop("pieces").withColumn("next_head", F.lead("head").over(window))
    sync_point = F.array_min(F.array_intersect("tail", "next_head"))
    is_last = F.col("next_head").isNull()
    is_aligned = F.bool_and(is_last | sync_point.isNotNull()).over(window)
    next_first_piece = F.when(
        F.col("in_step"), F.array_position("next_head", sync_point) - 1
    )
    return paired.withColumn("in_step", is_aligned).select(
        "key",
        "number",
        "in_step",
        is_last.alias("is_last"),
        F.coalesce(F.lag(next_first_piece).over(window), F.lit(0))
        .cast("int")
        .alias("first_piece"),
        (F.col("before_tail") + F.array_position("tail", sync_point) - 1)
        .cast("int")
        .alias("end_piece"),
    )


def _collect_in_order(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("number", column)))[column]
