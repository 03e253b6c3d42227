import pytest
from pyspark.sql import functions as F

from passagework import schemas
from passagework.functions.paths import bucket
from passagework.functions.splitting import Splitter
from passagework.operators.chunking import add_chunk_metadata, chunk_items
from passagework.operators.corpus_reports import compare_splitters
from passagework.plans.ingest import RejectedDocumentsError, check_items
from tests.support import create_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def document(*items: tuple[str, str]):
    rows = [
        ("s3://b/in/note.pdf", "note", item_index, *item)
        for item_index, item in enumerate(items)
    ]
    return create_df(schemas.ITEMS, rows)


def test_chunks_only_body_items_without_merging():
    items = document(
        ("section_header", "Intro"),
        ("text", "\t Año uno.\xa0\n"),
        ("text", " \n "),
        ("list_item", "first"),
        ("text", "ok 😀"),
    )
    assert collect_sorted_tuples(
        add_chunk_metadata(chunk_items(items)), "id", "chunk", "metadata.*"
    ) == [
        ("note.pdf_chunk_0", "Año uno.", "note.pdf", 0, "note", 8),
        ("note.pdf_chunk_1", "ok 😀", "note.pdf", 1, "note", 4),
    ]


def test_chunk_ids_can_use_full_path():
    chunks = add_chunk_metadata(chunk_items(document(("text", "a"))), F.col("path"))
    assert collect_sorted_tuples(chunks, "id") == [("s3://b/in/note.pdf_chunk_0",)]


@pytest.mark.parametrize("items_per_block", [1, 7, 10_000])
def test_chunk_indexes_are_contiguous_across_blocks(items_per_block):
    splitter = Splitter(8, 3)
    texts = {
        item_index: f"{item_index} word " * (item_index % 4)
        for item_index in range(-20, 400, 3)
    }
    rows = [
        ("long", None, item_index, "text", text) for item_index, text in texts.items()
    ]
    items = create_df(schemas.ITEMS, rows[::-1] + rows[::5])
    expected = [
        chunk for text in texts.values() for chunk in splitter.split(text.strip())
    ]
    chunks = chunk_items(items, splitter, items_per_block)
    assert collect_sorted_tuples(chunks, "chunk_index", "chunk") == list(
        enumerate(expected)
    )


def test_strict_check_fails_only_for_a_document_without_body():
    assert check_items(document(("text", "a")), strict=True).isEmpty()
    with pytest.raises(RejectedDocumentsError, match="note.pdf"):
        check_items(document(("title", "a")), strict=True)


def test_compare_splitters_handles_missing_body_text():
    report = compare_splitters(
        document(("title", "a")), [Splitter(9, 1), Splitter(20, 2)]
    )
    assert collect_sorted_tuples(report) == [
        (9, 1, 0, 0, None, 0),
        (20, 2, 0, 0, None, 0),
    ]


def test_bucket_rejects_local_path_in_strict_mode():
    with pytest.raises(Exception, match="not an object address: /data/note.pdf"):
        create_df("path string", [("/data/note.pdf",)]).select(
            bucket("path", strict=True)
        ).collect()
