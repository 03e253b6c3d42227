import base64
import os
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from passagework.llm import queries
from passagework.llm.pretokens import SPLIT_PATTERN
from passagework.llm.tokenizing import ChunkingSettings, Tokenizer
from passagework.llm.vocabulary import Vocabulary
from passagework.sources.scratch import get_checkpoint_dir
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    numbered,
    generate_text,
    add_extra_columns,
)
from tests.support import collect_dicts, create_df, table, collect_sorted_tuples

TEXT_FRAGMENTS = [
    "'",
    "'ll",
    "l",
    "s",
    "re",
    "the",
    " ",
    " ",
    "  ",
    "\n",
    "\xa0",
    "!",
    "7",
    "é",
    "語",
    "😀",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read()


@pytest.fixture(scope="module")
def library_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_text()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"]))
        | st.text("aeht", min_size=50, max_size=150)
        | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, library_ids, texts):
    ids = vocabulary.encode(vocabulary.split(pa.array(["cut off", *texts]))[1:])
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_regex_for_all_short_texts(vocabulary):
    alphabet = ["", "'", "l", "s", "r", "e", " ", "\n", "\x1c", "7", "語"]
    texts = [None, *map("".join, product(alphabet, repeat=5))]
    pattern = regex.compile(SPLIT_PATTERN)
    expected = [pattern.findall(text or "") for text in texts]
    assert vocabulary.split(pa.array(texts)).to_pylist() == expected


def test_character_classes_match_tiktoken(vocabulary, library_ids):
    # The contraction is a separate pre-token unless the preceding character is a symbol.
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"{character}'s  {character}1" for character in characters)
    assert vocabulary.encode(vocabulary.split(pa.array([text]))).to_pylist() == [
        library_ids(text)
    ]


def test_sample_document_digests_match_reference(spark, sample_dir, library_ids):
    expected = []
    for row in table(sample_dir, "documents"):
        ids = library_ids(row["text"])
        hash_inputs = " ".join(map(str, ids)), row["text"]
        digests = (sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(queries.token_digests(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "chunking",
    [ChunkingSettings(5, 5), ChunkingSettings(17, 14), ChunkingSettings(40, 30)],
)
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, vocabulary, library_ids, chunking
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(90))) for _ in range(1500)
    ]
    texts += [
        f"{generate_text(0, 30)} {fragment * 200} {generate_text(1, 30)}"
        for fragment in ("a", " ", "'", "1", "'s")
    ]
    encoded_df = Tokenizer(spark, vocabulary, chunking).encode(numbered(texts))
    assert collect_sorted_tuples(encoded_df, "doc_id", "token_ids") == list(
        enumerate(map(library_ids, texts))
    )


def test_encodes_null_empty_long_and_duplicate_texts(spark, vocabulary, library_ids):
    long_text = generate_text("long", 40_000)
    rows = [
        (None, None),
        (1, ""),
        (2, long_text),
        (2, long_text),
        (3, "ab" * 50_000),
        (4, "<|endoftext|>"),
    ]
    tokenizer = Tokenizer(spark, vocabulary)
    encoded_df = tokenizer.encode(add_extra_columns(documents(rows), "token_ids"))
    actual = collect_dicts(encoded_df.withColumn("decoded", tokenizer.decode()))
    assert_extra_columns_preserved(actual)
    assert sorted(row["doc_id"] or 0 for row in actual) == [0, 1, 2, 2, 3, 4]
    for row in actual:
        assert row["token_ids"] == library_ids(row["text"])
        assert row["decoded"] == (row["text"] or "").encode()
    assert tokenizer.encode(documents([])).isEmpty()


@pytest.mark.parametrize("unknown", [-1, 50_256, None])
def test_decode_rejects_unknown_token_id(vocabulary, unknown):
    with pytest.raises(ValueError, match="is not a token id"):
        vocabulary.decode(pa.array([[1, unknown]]))


def test_encoding_batch_size_is_bounded(spark, library_ids):
    class MemoryLimitedVocabulary(Vocabulary):
        def split(self, texts):
            if texts.nbytes > 600_000:
                raise MemoryError("too much text at once")
            return super().split(texts)

    text = "the sun and the moon " * 500
    input_df = spark.createDataFrame(pa.table({"text": [text] * 200})).repartition(1)
    encoded_df = Tokenizer(spark, MemoryLimitedVocabulary.read()).encode(input_df)
    assert (
        collect_sorted_tuples(encoded_df, "token_ids") == [(library_ids(text),)] * 200
    )


def test_checkpoint_row_group_size_is_bounded_for_long_texts(spark, vocabulary):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    text = generate_text("long", 10_000)
    checkpoint_dir = Path(get_checkpoint_dir(session))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    input_df = session.createDataFrame(
        pa.table({"text": [f"{n} {text}" for n in range(100)]})
    )
    assert Tokenizer(session, vocabulary).encode(input_df).count() == 100
    value_counts = [
        metadata.row_group(group).column(column).num_values
        for metadata in map(
            pq.read_metadata, set(checkpoint_dir.rglob("*.parquet")) - existing_files
        )
        for group, column in product(
            range(metadata.num_row_groups), range(metadata.num_columns)
        )
    ]
    assert sum(value_counts) > 2_000_000 and max(value_counts) < 300_000


@pytest.mark.parametrize("chunking", [ChunkingSettings(), ChunkingSettings(5, 5)])
def test_lossless_flag_requires_byte_exact_round_trip(spark, library_ids, chunking):
    class FaultyVocabulary(Vocabulary):
        def decode(self, ids):
            return pc.replace_substring(super().decode(ids), "moon", "noon")

    # The text with an invalid UTF-8 byte is synthetic test data.
    contents = [
        None,
        b"",
        "the sun, señor".encode(),
        b"a stray \xff byte",
        b"the sun and the moon",
    ]
    input_df = create_df("doc_id bigint, text binary", list(enumerate(contents)))
    checked_df = Tokenizer(spark, FaultyVocabulary.read(), chunking).encode_checked(
        input_df
    )
    assert checked_df.columns == ["doc_id", "text", "token_ids", "n_tokens", "lossless"]
    expected_ids = [
        library_ids(content and content.decode(errors="replace"))
        for content in contents
    ]
    assert collect_sorted_tuples(checked_df.drop("text")) == [
        (n, ids, len(ids), n < 3) for n, ids in enumerate(expected_ids)
    ]
