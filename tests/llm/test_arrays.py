from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from passagework.llm.arrays import ShingleSets, Words, bounded_slices
from passagework.llm.statistics import count_lines, count_repeated_words, word_chars
from tests.llm.corpora import shingles, windows, words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "😀",
    "\0",
    "longerthaneight",
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
TEXT_LIST_STRATEGY = st.lists(st.none() | TEXT_STRATEGY, max_size=8)


def make_sliced_array(texts: list) -> pa.Array:
    """Return the texts as a slice of a larger Arrow array, matching what tasks receive."""
    return pa.array(["before", None, *texts, "after"], pa.string())[2:-1]


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_tokenizes_words_and_hashes_without_collisions(texts):
    actual = Words(make_sliced_array(texts))
    expected = [word for text in texts for word in words(text)]
    spans = zip(actual.starts, actual.ends)
    assert [
        actual.data[start:end].tobytes().decode() for start, end in spans
    ] == expected
    assert list(actual.counts) == [len(words(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_hashed_shingle_sets_preserve_intersection_sizes(texts):
    actual = ShingleSets(make_sliced_array(texts), 5)
    expected = list(map(shingles, texts))
    hashed = list(map(set, np.split(actual.values, actual.offsets[1:])[:-1]))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]
    assert len(actual.fingerprints().unique()) == len(set(map(frozenset, expected)))


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_text_statistics_match_reference(texts):
    array = make_sliced_array(texts)
    actual = zip(
        word_chars(Words(array)),
        *count_lines(array),
        count_repeated_words(Words(array), 2)
    )
    for text, counts in zip(texts, actual, strict=True):
        lines = [line for line in (text or "").split("\n") if words(line)]
        bigrams = windows(words(text), 2)
        starts = [
            start
            for start, bigram in enumerate(bigrams)
            if Counter(bigrams)[bigram] > 1
        ]
        covered = {start + offset for start in starts for offset in (0, 1)}
        duplicate_lines = len(lines) - len(set(lines))
        assert counts == (
            len("".join(words(text))),
            len(lines),
            duplicate_lines,
            len(covered),
        )


def test_slices_cover_all_rows_and_respect_size_limit():
    texts = pa.array(["x" * 4, None, "x" * 4, "x" * 50, "", "x" * 4])
    assert list(bounded_slices(texts, 8)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
