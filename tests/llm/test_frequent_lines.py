import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from passagework.llm import queries, queries_sql
from passagework.llm.frequent_lines import LineThresholds, remove_frequent_lines
from passagework.llm.statistics import with_text_statistics
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    numbered,
    generate_text,
    windows,
    add_extra_columns,
    words,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    run_sql,
    table,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("spark")


def normalize_lines(text: str) -> list[tuple]:
    lines = (
        tuple(words(re.sub("[0-9]+", "0", line.lower()))) for line in text.split("\n")
    )
    return [line for line in lines if line]


def test_line_rules_match_brute_force_on_sample_documents(spark, sample_dir):
    input_rows = table(sample_dir, "documents")
    pages = {(row["source"], row["text"]) for row in input_rows}
    doc_freq = Counter(
        (host, line) for host, text in pages for line in set(normalize_lines(text))
    )
    expected = []
    for row in input_rows:
        text, tokens = row["text"], words(row["text"])
        lines = [line for line in text.split("\n") if words(line)]
        counts = Counter(ngrams := windows(tokens, 8))
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        repeated = len({start + offset for start in starts for offset in range(8)})
        failed = len(tokens) < 20 or 100 * repeated > 30 * len(tokens)
        removed_lengths = [
            len(line)
            for line in normalize_lines(text)
            if doc_freq[row["source"], line] > 3
        ]
        depleted = bool(removed_lengths) and len(tokens) - sum(removed_lengths) < max(
            20, len(tokens) / 2
        )
        stats = (
            len("".join(tokens)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
        )
        rule_results = (
            failed,
            not failed and not depleted,
            len(removed_lengths),
            sum(removed_lengths),
        )
        expected.append((row["doc_id"], len(tokens), *stats, repeated, *rule_results))
    result_df = queries.line_frequency_rules(spark, sample_dir)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_line_frequency_counts_distinct_documents_per_host():
    menus = ["home", "HOME  "] * 2
    pages = [
        (n, f"Page {n * 7}\n{generate_text(n, 30)}\n\n{menu}")
        for n, menu in enumerate(menus)
    ]
    rows = [(*page, None, None) for page in pages] + [(*pages[0], None, "elsewhere")]
    rows += [
        (None, "home\nHome\nlittle else"),
        (7, None),
        (8, ""),
        (9, "home\n" + "long " * 10**5),
    ]
    rows += [(6, generate_text("copied", 30))] * 9
    result_df = remove_frequent_lines(
        add_extra_columns(documents(rows), "depleted", "host", "page")
    )
    assert_extra_columns_preserved(collect_dicts(result_df))
    assert collect_sorted_tuples(
        result_df, "doc_id", "removed_lines", "removed_words", "depleted", "text"
    ) == [
        (None, 2, 2, True, "little else"),
        (0, 0, 0, False, pages[0][1]),
        *((n, 2, 3, False, f"{generate_text(n, 30)}\n") for n in range(4)),
        *[(6, 0, 0, False, generate_text("copied", 30))] * 9,
        (7, 0, 0, False, None),
        (8, 0, 0, False, ""),
        (9, 1, 1, False, "long " * 10**5),
    ]


def test_line_is_removed_only_if_it_also_exceeds_max_share():
    texts = [
        f"{generate_text(n, 5)}\n{'half' if n % 2 else generate_text(-n, 1)}\nall"
        for n in range(10)
    ]
    input_df = numbered(texts)
    result_df = remove_frequent_lines(input_df, LineThresholds(max_share=0.5))
    assert collect_sorted_tuples(result_df, "removed_lines") == [(1,)] * 10


def test_removes_boilerplate_present_in_small_fraction_of_large_host(spark, tmp_path):
    texts = [
        f"{generate_text(n, 5)}\n{generate_text('template', 30)}" for n in range(16)
    ]
    texts += [generate_text(n, 25) for n in range(16, 4000)]
    pq.write_table(numbered(texts).toArrow(), tmp_path / "documents.parquet")
    result_df = queries.line_frequency_rules(spark, str(tmp_path))
    expected = [(n, 30, False) if n < 16 else (n, 0, True) for n in range(4000)]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "removed_words", "kept") == expected
    )
    assert_same_rows(result_df, run_sql(str(tmp_path), queries_sql.LINE_RULE_VERDICTS))


def test_empty_input_has_no_rows_and_blank_texts_have_zero_counts():
    assert remove_frequent_lines(with_text_statistics(documents([]))).isEmpty()
    stats_df = with_text_statistics(numbered([None, "", " \n \n"]).select("text")).drop(
        "text"
    )
    assert collect_sorted_tuples(stats_df) == [(0,) * 5] * 3
