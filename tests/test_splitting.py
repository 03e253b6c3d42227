import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passagework.functions.splitting import SEPARATORS, Splitter
from passagework.functions.text import WHITE_SPACE
from tests.support import make_tracked_text_factory, create_df, collect_sorted_tuples


@pytest.mark.parametrize(
    ("text", "size", "overlap", "chunks"),
    [
        ("short", 10, 4, ["short"]),
        ("aaa bbb ccc ddd", 10, 4, ["aaa bbb", "bbb ccc", "ccc ddd"]),
        ("One. Two. Three.", 10, 0, ["One. Two", ". Three."]),
        ("aaaa bbbb cccc.", 10, 0, ["aaaa bbbb", "cccc", "."]),
        ("ab\ncccc dddd eeee\nfg", 10, 4, ["ab", "cccc dddd", "eeee", "fg"]),
        ("aa\nbb\n\ncc\ndd", 10, 0, ["aa\nbb", "cc\ndd"]),
        ("Why? Who? How", 10, 0, ["Why? Who", "? How"]),
        ("abcdefghijklmnop", 10, 3, ["abcdefghij", "hijklmnop"]),
        ("😀😀😀", 2, 0, ["😀😀", "😀"]),
        (" \n ", 10, 0, []),
        ("\t\tabcdefghij\r", 10, 3, ["abcdefghij"]),
    ],
)
def test_split_returns_expected_chunks(text, size, overlap, chunks):
    assert Splitter(size, overlap).split(text) == chunks


@pytest.mark.parametrize(
    ("length", "lengths"), [(750, [750]), (751, [750, 101]), (1600, [750, 750, 300])]
)
def test_default_chunk_size_and_overlap(length, lengths):
    assert list(map(len, Splitter().split("x" * length))) == lengths


@pytest.mark.parametrize(("size", "overlap"), [(10, 11), (10, -1), (0, 0)])
def test_rejects_invalid_size_or_overlap(size, overlap):
    with pytest.raises(ValueError):
        Splitter(size, overlap)


def reference_split_text(text, size, overlap, separators=SEPARATORS):
    """Split text recursively, as a simple, unoptimized reference for ``Splitter``."""
    found_separators = [separator for separator in separators if separator in text]
    segments = (
        text.replace(found_separators[0], "\0" + found_separators[0]).split("\0")
        if found_separators
        else text
    )
    chunks, buffer = [], []
    for segment in filter(None, segments):
        if found_separators and len(segment) >= size:
            chunks += [
                "".join(buffer),
                *reference_split_text(segment, size, overlap, found_separators[1:]),
            ]
            buffer = []
            continue
        if len("".join(buffer) + segment) > size:
            chunks.append("".join(buffer))
            while len("".join(buffer)) > min(overlap, size - len(segment)):
                del buffer[0]
        buffer.append(segment)
    return [chunk.strip() for chunk in [*chunks, "".join(buffer)] if chunk.strip()]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("ab😀 .!?\n\xa0", max_size=80), st.integers(1, 20), st.integers(0, 20))
def test_chunks_match_reference_and_preserve_content(text, size, overlap):
    overlap = min(overlap, size)
    chunks = Splitter(size, overlap).split(text)
    assert chunks == reference_split_text(text.strip(), size, overlap)
    assert all(0 < len(chunk) <= size and chunk in text for chunk in chunks)
    remaining = iter("".join(chunks))
    assert all(character in remaining for character in "".join(text.split()))


def test_whitespace_matches_python_isspace():
    assert WHITE_SPACE == "".join(filter(str.isspace, map(chr, range(0x110000))))


def test_number_of_chunks_in_memory_is_bounded(spark):
    make_tracked_text = make_tracked_text_factory()

    class TrackingSplitter(Splitter):
        def split(self, text):
            return [make_tracked_text()]

    bodies = [["x" * 5000] * 2, None, []] * 300
    documents_df = create_df(
        "id int, body array<string>", list(enumerate(bodies))
    ).repartition(1)
    _, chunk_lists = zip(
        *collect_sorted_tuples(
            documents_df.select(
                "id", TrackingSplitter().chunks_of_all(documents_df.body)
            )
        )
    )
    assert [chunks and len(chunks) for chunks in chunk_lists] == [2, None, []] * 300
    assert max(int(chunk) for chunks in chunk_lists for chunk in chunks or []) < 120
