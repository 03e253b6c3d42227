import pyarrow as pa

from passagework.functions.slicing import bounded_slices, use_small_batches
from tests.support import make_dummy_files, collect_sorted_tuples


def test_string_lists_are_sliced_by_byte_size():
    lists = pa.array(
        [["skipped"], ["ññ", None, "abcd"], None, [], ["abcdefgh"], ["a"]]
    )[1:]
    assert list(bounded_slices(lists, 8)) == [slice(0, 1), slice(1, 4), slice(4, 5)]
    assert list(bounded_slices(lists[:0], 8)) == [slice(0, 0)]


def test_large_files_use_small_arrow_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"files": [len(batch)]}) for batch in batches)

    session = spark.newSession()
    use_small_batches(session)
    (batch_sizes,) = zip(
        *collect_sorted_tuples(
            make_dummy_files(session, 20, 1 << 20).mapInArrow(
                get_batch_sizes, "files bigint"
            )
        )
    )
    assert sum(batch_sizes) == 20 and max(batch_sizes) <= 5
