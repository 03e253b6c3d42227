from collections import defaultdict
from itertools import accumulate, pairwise, takewhile

import pytest

from passagework.llm import queries
from passagework.llm.paragraphs import LshSettings, tune_bands
from passagework.llm.substrings import remove_repeats
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    cluster_by_brute_force,
    documents,
    apply_random_edits,
    split_lowercase_words,
    numbered,
    generate_text,
    shingles,
    windows,
    add_extra_columns,
    words,
)
from tests.support import collect_dicts, table, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def get_line_spans(text: str | None) -> list[tuple[int, int]]:
    word_counts = (len(words(line)) for line in (text or "").split("\n"))
    return list(pairwise(accumulate(filter(None, word_counts), initial=0)))


def get_merged_line_spans(text: str | None) -> set[tuple[int, int]]:
    """Return the word spans formed by merging consecutive short lines (under 50 words each).

    Each short line is extended forwards and, separately, backwards until the span reaches 50 words.
    """
    line_spans = get_line_spans(text)
    merged_spans = set()
    for line_index, anchor in enumerate(line_spans):
        for candidates in (line_spans[line_index:], line_spans[line_index::-1]):
            for candidate in takewhile(lambda span: span[1] - span[0] < 50, candidates):
                if max(*anchor, *candidate) - min(*anchor, *candidate) >= 50:
                    merged_spans.add(
                        (min(*anchor, *candidate), max(*anchor, *candidate))
                    )
                    break
    return merged_spans


def find_duplicates_by_brute_force(texts: dict) -> dict[int, set[int]]:
    """Return the positions of the duplicate words to remove from each document."""
    removed_positions = defaultdict(set)
    first_doc_by_window = {}
    paragraph_shingles = {}
    for doc_id, text in sorted(texts.items()):
        for start, window in enumerate(windows(split_lowercase_words(text), 50)):
            if first_doc_by_window.setdefault(window, doc_id) < doc_id:
                removed_positions[doc_id].update(range(start, start + 50))
        start = 0
        for line in (text or "").split("\n"):
            if (word_count := len(words(line))) >= 50:
                paragraph_shingles[doc_id, start, start + word_count] = shingles(line)
            start += word_count
        for start, end in get_merged_line_spans(text):
            paragraph_shingles[doc_id, start, end] = shingles(
                " ".join(words(text)[start:end])
            )
    first_doc_by_cluster_shingle = {}
    for (doc_id, start, end), root in sorted(
        cluster_by_brute_force(paragraph_shingles, "0.8").items()
    ):
        indexed_shingles = enumerate(
            windows(split_lowercase_words(texts[doc_id])[start:end], 5), start
        )
        duplicates = {
            pos: shingle
            for pos, shingle in indexed_shingles
            if first_doc_by_cluster_shingle.setdefault((root, shingle), doc_id) < doc_id
        }
        line_spans = get_line_spans(texts[doc_id])
        if (start, end) in line_spans:
            if root[0] < doc_id:
                removed_positions[doc_id].update(range(start, end))
        elif 5 * len(set(duplicates.values())) >= 4 * len(
            paragraph_shingles[doc_id, start, end]
        ):
            overlapping_spans = (
                span
                for span in line_spans
                if min(duplicates) < span[1] and span[0] < max(duplicates) + 5
            )
            removed_positions[doc_id].update(
                *(range(*span) for span in overlapping_spans)
            )
    return removed_positions


def assert_removals_match_brute_force(rows: list[dict], texts: dict) -> None:
    expected = find_duplicates_by_brute_force(texts)
    assert sorted(row["doc_id"] for row in rows) == sorted(texts) and expected
    for row in rows:
        text, removed_positions = texts[row["doc_id"]], expected[row["doc_id"]]
        spans = (range(span["start"], span["end"]) for span in row["removed_spans"])
        assert [pos for span in spans for pos in span] == sorted(removed_positions)
        assert row["removed_words"] == len(removed_positions) and (
            removed_positions or row["text"] == text
        )
        assert words(row["text"]) == [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]


def test_sample_document_removals_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    assert_removals_match_brute_force(
        collect_dicts(queries.repeated_substrings(spark, sample_dir)), texts
    )


def test_removes_near_duplicate_paragraphs_and_exact_duplicate_passages():
    paragraph = generate_text("paragraph", 140)
    passage = generate_text("passage", 70).split()
    texts = [
        f"{generate_text(n, 9)}\n{apply_random_edits(paragraph, n % 9, n)}\n{generate_text(-n, 9)}"
        for n in range(1, 60)
    ]
    texts += [
        f"{generate_text((n, 1), 200)} {' '.join(passage[start:end])} {generate_text((n, 2), 200)}"
        for n, (start, end) in enumerate(
            [(10, 40), (0, 60), (0, 49), (0, 50), (5, 70), (0, 70)]
        )
    ]
    texts += [
        "\n".join(passage).upper(),
        "same " * 300,
        "same " * 49,
        "same " * 51,
        None,
        "",
        " ",
    ]
    long_text = generate_text("long", 40_000)
    texts += [long_text, f"Again: {long_text[9000:]}", f"{generate_text(0, 60)}\n" * 2]
    result_df = remove_repeats(numbered(texts), LshSettings(tile_size=6))
    assert_removals_match_brute_force(collect_dicts(result_df), dict(enumerate(texts)))


def test_removes_near_duplicate_short_line_passage_regardless_of_context():
    halves = [
        (generate_text(("left", n), 22), generate_text(("right", n), 23))
        for n in range(4)
    ]
    lines = [" ".join(pair) for pair in halves]
    texts = ["\n".join(lines)]
    expected = [(0, "\n".join(lines))]
    for doc_id, context_length in enumerate((2, 17, 35, 60), start=1):
        edited_lines = [f" edit{doc_id} ".join(pair) for pair in halves]
        header = generate_text((doc_id, "top"), context_length)
        footer = generate_text((doc_id, "end"), context_length)
        texts.append("\n".join([header, *edited_lines, footer]))
        expected.append((doc_id, f"{header}\n{footer}"))
    texts.append(f"{generate_text('own', 60)}\n{lines[3]}\n{generate_text('more', 60)}")
    expected.append((5, texts[-1]))
    assert (
        collect_sorted_tuples(remove_repeats(numbered(texts)), "doc_id", "text")
        == expected
    )


def test_removal_does_not_extend_past_duplicate_list_items():
    items = [generate_text(("item", n), 2) for n in range(100)]
    result_df = remove_repeats(numbered(["\n".join(items[:30]), "\n".join(items)]))
    assert collect_sorted_tuples(result_df, "doc_id", "removed_words") == [
        (0, 0),
        (1, 60),
    ]


def test_removal_preserves_line_breaks_and_handles_null_and_duplicate_ids():
    shared = generate_text("shared", 60)
    unique = generate_text("own", 90)
    rows = [
        (1, shared),
        (1, shared),
        (2, f"Top\n{shared}\nEnd\n"),
        (2, "Other"),
        (3, shared),
    ]
    rows += [(3, shared), (None, f"{unique} {shared}  é"), (4, None)]
    result_df = remove_repeats(add_extra_columns(documents(rows), "removed_words"))
    assert_extra_columns_preserved(collect_dicts(result_df))
    assert collect_sorted_tuples(result_df, "doc_id", "text", "removed_words") == [
        (None, f"{unique} é", 60),
        *[(1, shared, 0)] * 2,
        (2, "Other", 0),
        (2, "Top\nEnd\n", 60),
        *[(3, "", 60)] * 2,
        (4, None, 0),
    ]


def test_empty_input_returns_empty_result():
    assert remove_repeats(documents([])).isEmpty()


def test_tune_bands_maximizes_selectivity_for_target_recall():
    assert tune_bands(0.8, 0.999, 64) == (16, 4)
    assert tune_bands(0.8, 0.99, 64) == (12, 5)
    with pytest.raises(ValueError, match="cannot reach"):
        LshSettings(hashes=2)
