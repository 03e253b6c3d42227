"""Per-document text statistics used by quality filters and quality models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from passagework.llm.arrays import (
    Words,
    as_structs,
    hash_bytes,
    list_counts,
    list_offsets,
    list_sums,
    mix_hash64,
)
from passagework.llm.frames import sliced_udf, text_column, with_struct_fields

SYMBOLS = b"#*$%&|<>"

_STATISTICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add statistics columns computed over the full text. All are 0 for null or empty text.

    - ``n_words``: words, delimited by ASCII whitespace.
    - ``word_chars``: code points in words.
    - ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    """
    return with_struct_fields(
        documents, sliced_udf(_compute_statistics, _STATISTICS_SCHEMA)(text_column())
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    return as_structs(
        n_words=words.counts,
        word_chars=word_chars(words),
        n_symbols=count_bytes(words, SYMBOLS),
        n_dup_lines=count_lines(texts)[1],
        n_repeat_words=count_repeated_words(words, 8),
    )


def count_bytes(words: Words, target_bytes: bytes) -> np.ndarray:
    mask = words.data.tobytes().translate(
        bytes(byte in target_bytes for byte in range(256))
    )
    return list_counts(np.frombuffer(mask, bool), words.byte_offsets)


def word_chars(words: Words) -> np.ndarray:
    continuation_counts = list_counts(words.data & 0xC0 == 0x80, words.byte_offsets)
    return list_sums(words.ends - words.starts, words.offsets) - continuation_counts


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = Words(lines_by_text.flatten())
    non_blank = np.flatnonzero(lines.counts)
    hashes = hash_bytes(
        lines.data, lines.byte_offsets[non_blank], lines.byte_offsets[non_blank + 1]
    )
    offsets = np.searchsorted(non_blank, list_offsets(lines_by_text))
    return np.diff(offsets), count_duplicates(hashes, offsets)


def count_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the duplicates in each list of hashes (length minus distinct count)."""
    return np.diff(
        np.searchsorted(np.sort(_find_duplicate_pairs(hashes, offsets)[0]), offsets)
    )


def count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    ngram_starts, offsets = words.windows(ngram_size)
    repeated = np.zeros(len(ngram_starts), bool)
    repeated[
        np.concatenate(
            _find_duplicate_pairs(
                words.sequence_hashes(ngram_starts, ngram_size), offsets
            )
        )
    ] = True
    repeat_starts = ngram_starts[repeated]
    newly_covered = np.minimum(np.diff(repeat_starts, prepend=-ngram_size), ngram_size)
    return list_sums(newly_covered, np.searchsorted(repeat_starts, words.offsets))


def _find_duplicate_pairs(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of equal hashes within each list; n equal hashes chain into n - 1 pairs."""
    salts = mix_hash64(np.arange(len(offsets) - 1, dtype=np.uint64))
    salted = hashes + np.repeat(salts, np.diff(offsets))
    order = np.argsort(salted)
    matches = np.flatnonzero(np.diff(salted[order]) == 0)
    return order[matches], order[matches + 1]
