import io
import json
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from passagework import schemas
from passagework.functions.text import tokens
from passagework.models import embedding
from passagework.models.embedding import HashingModel, TokenVectorModel, batch_tokens
from passagework.models.neural import BatchedModel, onnx_encoder, server_encoder
from passagework.operators.reembedding import embed_or_reuse
from passagework.queries import documents, embeddings
from tests.support import (
    assert_same_rows,
    collect_dicts,
    entry,
    create_df,
    table,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("spark")

WEIGHTS = [("año", [3.0, 0.0]), ("sol", [0.0, 2.0]), ("no", [0.0, -2.0])]


def get_approx_embeddings(model, texts: list[str | None]) -> list:
    df = create_df("number int, text string", list(enumerate(texts))).coalesce(1)
    embedded_df = model.embed(df, "text", "vector")
    assert embedded_df.dtypes == [*df.dtypes, ("vector", "array<float>")]
    return [
        vector and pytest.approx(vector)
        for _, vector in collect_sorted_tuples(embedded_df, "number", "vector")
    ]


@pytest.mark.parametrize("max_broadcast", [1000, 4], ids=["broadcast", "joined"])
def test_token_vectors_are_summed_and_normalized(max_broadcast):
    model = TokenVectorModel(
        create_df("token string, vector array<float>", WEIGHTS), 2, max_broadcast
    )
    texts = [
        "SOL7sol, ¿Año?",
        None,
        "",
        "luna",
        "sol no",
        "an\u0303o",
        "x " * 9000 + "sol",
        "",
    ]
    zero = [0, 0]
    assert get_approx_embeddings(model, texts) == [
        [0.6, 0.8],
        None,
        zero,
        zero,
        zero,
        zero,
        [0, 1],
        zero,
    ]


@pytest.mark.parametrize("texts", [[None], [""], ["7"]])
def test_handles_batches_without_tokens(texts):
    weights = create_df("token string, vector array<float>", WEIGHTS)
    for model in (TokenVectorModel(weights, 2), HashingModel(2)):
        assert get_approx_embeddings(model, texts) == [
            None if texts[0] is None else [0, 0]
        ]


def test_arrow_and_spark_tokenizers_match():
    texts = [
        "İstanbul ΟΔΟΣ Straße",
        "a²b ½ Ⅷ x_y 山川\xa0ǅ",
        "e\u0301\ta\x1cb",
        "",
        " a  b ",
    ]
    arrow_tokens, row_indices = batch_tokens(pa.array(texts))
    df = create_df("number int, text string", list(enumerate(texts)))
    spark_rows = collect_sorted_tuples(df.withColumn("text", tokens("text")))
    assert list(zip(row_indices, arrow_tokens.to_pylist())) == [
        (i, token) for i, row_tokens in spark_rows for token in row_tokens
    ]


def test_encoder_calls_are_batched_deduplicated_and_retried():
    def load_encoder():
        calls = []

        def encode(texts):
            calls.append(texts)
            if len(texts) > 4 or len(set(texts)) < len(texts):
                raise SystemExit("too many or repeated texts")
            if len(calls) % 3 == 1:
                raise ConnectionError("dropped")
            return [[len(text), np.nan if len(calls) == 2 else 1] for text in texts]

        return encode

    texts = ["x" * (i % 11) for i in range(30)]
    model = BatchedModel(load_encoder, 2, batch_size=4, pause=0)
    assert get_approx_embeddings(model, [*texts, None]) == [
        *([len(text), 1] for text in texts),
        None,
    ]


def test_job_fails_when_encoder_retries_are_exhausted():
    model = BatchedModel(lambda: lambda texts: [[1.0]] * len(texts), 2, pause=0)
    with pytest.raises(Exception, match="unusable vectors"):
        get_approx_embeddings(model, ["a"])


def test_existing_embeddings_are_reused_without_encoding():
    def encode(texts):
        return [{"new": [5.0, 5.0]}[text] for text in texts]

    index_rows = [
        entry("b", chunk="old", vector=(2, 0)),
        entry("a", chunk="old"),
        entry(chunk=None),
    ]
    chunks = create_df(
        "path string, chunk_index int, chunk string", [("p", 0, "old"), ("p", 1, "new")]
    )
    model = BatchedModel(lambda: encode, 2, attempts=1)
    embedded_df = embed_or_reuse(chunks, create_df(schemas.INDEX, index_rows), model)
    assert collect_sorted_tuples(embedded_df, "reused", "embeddings") == [
        (False, [5, 5]),
        (True, [1, 0]),
    ]


@pytest.mark.parametrize(
    "reply",
    [
        {"embeddings": [[1], [2]]},
        {"data": [{"index": 1, "embedding": [2]}, {"index": 0, "embedding": [1]}]},
    ],
)
def test_server_encoder_builds_request_and_parses_response(monkeypatch, reply):
    def mock_urlopen(request, timeout):
        assert json.loads(request.data) == {"model": "small", "input": ["a", "ñ"]}
        return io.StringIO(json.dumps(reply))

    # The URL is a placeholder; no network request is made.
    monkeypatch.setattr("urllib.request.urlopen", mock_urlopen)
    assert server_encoder("http://models.invalid/embed", "small")(["a", "ñ"]) == [
        [1],
        [2],
    ]


def make_onnx_lookup_model(weights: np.ndarray) -> bytes:
    """Build a single-node ONNX model that maps each token ID to its row in ``weights``."""

    def encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
        encoded = b""
        for field_number, value in fields:
            if isinstance(value, int):
                encoded += bytes([field_number << 3, value])
            else:
                encoded += (
                    bytes(
                        [field_number << 3 | 2, len(value) & 127 | 128, len(value) >> 7]
                    )
                    + value
                )
        return encoded

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    vocab_size, dimension = weights.shape
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, b"weights"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
            ),
        ),
        (2, b"lookup"),
        (
            5,
            encode_protobuf(
                (1, vocab_size),
                (1, dimension),
                (2, 1),
                (8, b"weights"),
                (9, weights.tobytes()),
            ),
        ),
        (11, encode_value_info(b"input_ids", 7)),
        (12, encode_value_info(b"states", 1)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_onnx_encoder_processes_all_windows_of_long_text(tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 1, "b": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        make_onnx_lookup_model(np.float32([[9, 9], [1, 0], [0, 1]]))
    )
    model = BatchedModel(
        partial(onnx_encoder, str(tmp_path), window=3, windows_per_run=2), 2
    )
    assert get_approx_embeddings(model, ["a a a b b b b", "b", ""]) == [
        [0.6, 0.8],
        [0, 1],
        [0, 0],
    ]


@pytest.mark.parametrize("from_folder", [False, True])
def test_batched_embeddings_match_per_chunk_inference(
    spark, sample_dir, tmp_path, from_folder
):
    files = {row["name"]: row["content"] for row in table(sample_dir, "encoder_files")}
    onnx_session = pytest.importorskip("onnxruntime").InferenceSession(
        files["model.onnx"]
    )
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_buffer(
        files["tokenizer.json"]
    )
    session, expected = spark.newSession(), []
    if from_folder:
        for name, content in files.items():
            (tmp_path / name).write_bytes(content)
        session.conf.set("spark.passagework.onnx.folder", str(tmp_path))
        session.conf.set("spark.passagework.onnx.dimension", 64)
    for row in collect_dicts(documents.chunk_ids(spark, sample_dir)):
        input_ids = np.array([tokenizer.encode(row["chunk"]).ids])
        ((vector,),) = onnx_session.run(
            None, {"input_ids": input_ids, "attention_mask": np.ones_like(input_ids)}
        )
        expected.append((row["path"], row["chunk_index"], row["id"], vector.tolist()))
    assert collect_sorted_tuples(
        embeddings.embed_with_neural_model(session, sample_dir)
    ) == sorted(expected)


@pytest.mark.parametrize("hashing", [False, True])
def test_tokenization_memory_is_bounded(monkeypatch, hashing):
    weights = create_df("token string, vector array<float>", WEIGHTS)
    model = HashingModel(2) if hashing else TokenVectorModel(weights, 2)
    texts = [("año sol " * 500,), (None,), ("",), ("no " * 500,)]

    def embed_rows(rows: list) -> list[dict]:
        return collect_dicts(
            model.embed(create_df("text string", rows).coalesce(1), "text", "vector")
        )

    def tokenize_with_size_limit(batch: pa.Array):
        if batch.nbytes > 600_000:
            raise MemoryError("too many texts at once")
        return batch_tokens(batch)

    expected = embed_rows(texts) * 400
    monkeypatch.setattr(embedding, "batch_tokens", tokenize_with_size_limit)
    assert_same_rows(embed_rows(texts * 400), expected)
