from collections import Counter
from itertools import cycle

import pytest

from passagework.llm import queries
from passagework.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    compute_source_targets,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    add_extra_columns,
    words,
)
from tests.support import collect_dicts, create_df, table, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def compute_expected_targets(sizes: dict, total: float) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining = total * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped:
            return targets | shares
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.mark.parametrize("total", [0, 0.5, 1.5, 1.95, 3])
def test_redistributes_excess_from_capped_sources(total):
    sizes = {
        None: 70,
        "": 10,
        "B": 1000,
        "a": 300,
        "b": 0,
        "￿": 300,
        "😀": 300,
        "z": 45,
    }
    input_df = create_df("source string, source_size bigint", list(sizes.items()))
    result_df = compute_source_targets(
        input_df, cyclic_weights(5, 2, 1), total, max_rate=2
    )
    expected = compute_expected_targets(sizes, total)
    assert dict(collect_sorted_tuples(result_df, "source", "target")) == pytest.approx(
        expected
    )


def test_sample_mixture_is_within_tolerance_of_source_targets(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in table(sample_dir, "documents")}
    sizes = Counter()
    sampled = Counter()
    variance = Counter()
    for row in docs_by_id.values():
        sizes[row["source"]] += len(words(row["text"]))
    targets = compute_expected_targets(sizes, 1.5)
    rows = collect_sorted_tuples(queries.source_mixture(spark, sample_dir))
    assert [row[0] for row in rows] == sorted(docs_by_id)
    for doc_id, size, source_size, target, sampled_words in rows:
        source = docs_by_id[doc_id]["source"]
        rate = target / source_size
        assert (size, source_size) == (
            len(words(docs_by_id[doc_id]["text"])),
            sizes[source],
        )
        assert target == pytest.approx(targets[source])
        assert sampled_words in (int(rate) * size, min(int(rate) + 1, 2) * size)
        sampled[source] += sampled_words
        variance[source] += size**2 * (rate % 1) * (1 - rate % 1)
    assert all(
        abs(sampled[src] - targets[src]) <= 4 * variance[src] ** 0.5 + 1e-6
        for src in sizes
    )


def test_copy_counts_match_sampling_rates_regardless_of_partitioning():
    input_df = documents([(n, "two words", None, "abc"[n % 3]) for n in range(6000)])
    weights = named_weights({"a": 9, "b": 1})
    mixed = collect_sorted_tuples(
        mix_sources(input_df, weights), "source", "doc_id", "copy"
    )
    assert mixed == collect_sorted_tuples(
        mix_sources(input_df.repartition(7), weights), "source", "doc_id", "copy"
    )
    assert mixed != collect_sorted_tuples(
        mix_sources(input_df, weights, seed=1), "source", "doc_id", "copy"
    )
    expected = {("a", 0): 2000, ("a", 1): 2000, ("a", 2): 1400, ("b", 0): 600}
    assert Counter((source, copy) for source, _, copy in mixed) == pytest.approx(
        expected, abs=70
    )


def test_mixing_handles_null_empty_long_and_duplicate_rows():
    rows = [(None, "a b", None, None), (1, None, None, "silent"), (2, "", None, "s")]
    rows += [(3, "word " * 100_000, None, "s")] * 2
    input_df = add_extra_columns(documents(rows), "size", "copy", "rate", "weight")
    mixed_df = mix_sources(input_df, cyclic_weights(1), total=2, max_rate=2)
    assert_extra_columns_preserved(collect_dicts(mixed_df))
    assert (
        collect_sorted_tuples(mixed_df, "doc_id", "size")
        == [(None, 2)] * 2 + [(2, 0)] * 2 + [(3, 100_000)] * 4
    )
    assert mix_sources(documents([]), cyclic_weights(1)).isEmpty()
