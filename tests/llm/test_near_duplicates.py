import random

import numpy as np
import pytest

from passagework.llm import linking, queries
from passagework.llm.components import connected_components
from passagework.llm.near_duplicates import (
    BottomKSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from passagework.sources.scratch import Scratch
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    cluster_by_brute_force,
    documents,
    apply_random_edits,
    numbered,
    generate_text,
    shingles,
    find_connected_components,
    add_extra_columns,
)
from tests.support import collect_dicts, create_df, table, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def compute_expected_groups(texts: dict, threshold: str) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    clusters = cluster_by_brute_force(shingle_sets, threshold)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in clusters.items()
    )


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    groups_df = queries.near_duplicate_documents(spark, sample_dir)
    assert groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert collect_sorted_tuples(groups_df) == compute_expected_groups(texts, "0.85")


def test_large_clusters_chains_and_borderline_pairs_match_brute_force():
    page = generate_text("page", 150)
    chain_words = generate_text("drift", 300).split()
    borderline_words = generate_text("edge", 24).split()
    texts = [apply_random_edits(page, i % 9, i) for i in range(120)]
    texts += [
        apply_random_edits(texts[8 + 9 * (i % 3)], 1, ("twice", i)) for i in range(30)
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 190, 6)]
    texts += [
        f"{generate_text('notice', 80)} {generate_text(i, i % 14)}" for i in range(40)
    ]
    texts += [
        " ".join(borderline_words),
        " ".join(borderline_words[:21]),
        " ".join(borderline_words[4:]),
    ]
    texts += [
        generate_text("long", 60_000),
        apply_random_edits(generate_text("long", 60_000), 500, 0),
    ]
    texts += ["Two words", "two\tWORDS\n", "É", "é", "", "", " \n", None, None]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        numbered(texts), BottomKSettings(threshold=0.85, tile_size=6)
    )
    assert collect_sorted_tuples(groups_df) == compute_expected_groups(
        dict(enumerate(texts)), "0.85"
    )


def test_cluster_without_hub_is_linked_without_all_pairs_comparison(monkeypatch):
    tile_counts, original_verify = [], linking._verify

    def verify_spy(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    page_words = generate_text("page", 200).split()
    rng = random.Random(0)

    def make_copy_with_two_edits(copy_id: int) -> str:
        positions = rng.sample(range(5, 195, 10), 2)
        return " ".join(
            f"edit{copy_id}" if n in positions else word
            for n, word in enumerate(page_words)
        )

    # Two copies are similar if and only if they share an edit position.
    monkeypatch.setattr(linking, "_verify", verify_spy)
    texts = [
        *map(make_copy_with_two_edits, range(3000)),
        apply_random_edits(" ".join(page_words), 9, 0),
    ]
    groups_df = find_near_duplicate_groups(
        numbered(texts), BottomKSettings(threshold=0.85, tile_size=32)
    )
    assert collect_sorted_tuples(groups_df.groupBy("component_id").count()) == [
        (0, 3000),
        (3000, 1),
    ]
    assert sum(tile_counts) < 3000 * 3000 / 16 / 8


def test_keeps_one_row_per_group_with_null_and_duplicate_ids():
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (4, first),
        (4, first),
        (4, first + " more"),
        (9, first),
        (None, first),
        (9, second),
    ]
    rows += [(None, third), (None, third), (1, None), (1, None), (2, "")]
    input_df = add_extra_columns(documents(rows), "kept", "component_id")
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert_extra_columns_preserved(collect_dicts(deduplicated_df))
    expected = [(None, third), (1, None), (1, None), (2, ""), (4, first), (9, second)]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_returns_empty_result():
    assert drop_near_duplicates(documents([])).isEmpty()


def test_union_sketch_estimates_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(-(2**62), 2**62, 3000)
    reference = np.sort(hashes[:2000])
    candidates = [np.sort(hashes[start:]) for start in (0, 1000, 2000)]
    assert BottomKSettings(k=512).estimate(reference, candidates) == pytest.approx(
        [2 / 3, 1 / 3, 0], abs=0.06
    )
    assert list(
        BottomKSettings().estimate(reference[:4], [reference[:3], reference[2:8]])
    ) == [3 / 4, 2 / 8]


def test_connected_components_handles_chains_hubs_and_self_loops(spark):
    chain_nodes = random.Random(1).sample(range(100), 100)
    hub_edges = [(500, spoke) for spoke in range(200, 300)]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *hub_edges, (7, 7), (900, 900)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with Scratch(spark) as scratch:
        actual = collect_sorted_tuples(
            connected_components(
                create_df("one bigint, other bigint", edges * 2), scratch
            )
        )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
