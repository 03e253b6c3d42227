import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from passagework.llm import queries
from passagework.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    numbered,
    add_extra_columns,
)
from tests.support import collect_dicts, table, collect_sorted_tuples


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list[dict]) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 24, 100_000])
def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(shards):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    before = jump_hash(keys, shards)
    after = jump_hash(keys, shards + 1)
    expected = [reference_jump_hash(int(key) % 2**64, shards) for key in keys[:300]]
    assert list(before[:300]) == expected
    assert set(after[before != after]) <= {shards}
    assert np.mean(before != after) == pytest.approx(1 / (shards + 1), abs=0.01)


def test_sample_documents_populate_all_shards(spark, sample_dir):
    rows = collect_dicts(queries.jump_shards(spark, sample_dir))
    texts = {
        row["doc_id"]: row["text"].encode() for row in table(sample_dir, "documents")
    }
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_contiguous_slots(rows)
    assert {row["shard"] for row in rows} == set(range(24))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {24}


def test_slots_for_null_skewed_and_duplicate_keys_are_independent_of_partitioning(
    spark,
):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "x" * 10**6)]
    input_df = documents([*rows, *((7, str(i)) for i in range(200))])
    sharded_df = assign_shards(
        add_extra_columns(input_df, "shard", "slot"), 3, tie_breakers=["text"]
    )
    actual = collect_dicts(sharded_df)
    assert_contiguous_slots(actual)
    assert_extra_columns_preserved(actual)
    assert (
        len(actual) == 205
        and len(Counter((row["doc_id"], row["shard"]) for row in actual)) == 4
    )
    resharded_df = assign_shards(input_df.repartition(5), 3, tie_breakers=["text"])
    assert collect_sorted_tuples(resharded_df) == collect_sorted_tuples(
        sharded_df, *resharded_df.columns
    )
    assert assign_shards(documents([]), 3).isEmpty()


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(numbered(["text"] * 50), 2), str(tmp_path / "shards"))
    for shard in (0, 1):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []
