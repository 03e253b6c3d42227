"""Batched embedding inference with a local neural network or a model server."""

import json
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.arrow import to_vectors, normalize_rows

# Maps a list of texts to one vector per text.
Encoder = Callable[[list[str]], ArrayLike]

MAX_BROADCAST_MODEL_BYTES = 1 << 30
_MODEL_FILES = ("model.onnx", "tokenizer.json")


@dataclass(frozen=True)
class BatchedModel:
    """Runs an encoder on the executors in bounded batches, retrying failed calls.

    Texts are deduplicated within each Arrow batch and sorted by length to minimize padding. A call
    that fails or returns invalid vectors is retried with exponential backoff, and its batch is
    split in half in case it was too large. Once the attempts are exhausted, the task fails and
    Spark reschedules it, so no text is ever left without a vector.

    Attributes:
        load: Encoder factory, called once in each task that has texts.
        dimension: Dimension of the encoder's output vectors.
        batch_size: Maximum number of texts per call.
        attempts: Maximum number of attempts per text before the task fails.
        pause: Initial backoff in seconds; doubles after each further failure.
    """

    load: Callable[[], Encoder]
    dimension: int
    batch_size: int = 256
    attempts: int = 5
    pause: float = 0.5

    def embed(self, df: DataFrame, text: str, vector: str) -> DataFrame:
        @F.arrow_udf("array<float>")
        def call_encoder(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            get_encoder = cache(self.load)
            for texts in batches:
                encoded = texts.dictionary_encode()
                unique_texts = encoded.dictionary.to_numpy(zero_copy_only=False)
                length_order = np.argsort(
                    [len(value) for value in unique_texts], kind="stable"
                )
                vectors = np.empty((len(unique_texts), self.dimension), np.float32)
                for start in range(0, len(unique_texts), self.batch_size):
                    batch_indices = length_order[start : start + self.batch_size]
                    vectors[batch_indices] = self._call(
                        get_encoder(), unique_texts[batch_indices]
                    )
                yield to_vectors(vectors).take(encoded.indices)

        return df.withColumn(vector, call_encoder(text))

    def _call(
        self, encoder: Encoder, texts: np.ndarray, failures: int = 0
    ) -> np.ndarray:
        try:
            vectors = np.asarray(encoder(list(texts)), np.float32)
            if (
                vectors.shape != (len(texts), self.dimension)
                or not np.isfinite(vectors).all()
            ):
                raise ValueError(
                    f"the encoder gave unusable vectors of the shape {vectors.shape}"
                )
            return vectors
        except Exception:
            if failures + 1 >= self.attempts:
                raise
        time.sleep(self.pause * 2**failures)
        halves = filter(len, np.array_split(texts, 2))
        return np.vstack([self._call(encoder, half, failures + 1) for half in halves])


def server_encoder(url: str, model: str, timeout: float = 120) -> Encoder:
    """Create an encoder that POSTs ``{"model", "input"}`` to an embedding server.

    The response may list the vectors under ``embeddings``, or as objects under ``data``.
    """

    def encode(texts: list[str]) -> list[list[float]]:
        body = json.dumps({"model": model, "input": texts}).encode()
        request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=timeout) as response:
            payload = json.load(response)
        if "embeddings" in payload:
            return payload["embeddings"]
        return [
            item["embedding"]
            for item in sorted(payload["data"], key=lambda x: x["index"])
        ]

    return encode


def onnx_model(files: DataFrame, dimension: int, **settings) -> BatchedModel:
    """Load an ONNX model from ``(name, content)`` rows holding the two ``onnx_encoder`` files.

    The files are broadcast, so executors need no local copy. ``settings`` are passed to
    ``BatchedModel``.
    """
    model_files = files.filter(F.col("name").isin(*_MODEL_FILES))
    sizes = dict(model_files.groupBy("name").agg(F.sum(F.length("content"))).collect())
    if missing := [name for name in _MODEL_FILES if not sizes.get(name)]:
        raise FileNotFoundError(f"the model's table lacks {missing[0]}")
    if sum(sizes.values()) > MAX_BROADCAST_MODEL_BYTES:
        raise ValueError(
            "the model is too large to broadcast; install it on the executors"
        )
    contents = {row["name"]: bytes(row["content"]) for row in model_files.collect()}
    files_bc = files.sparkSession.sparkContext.broadcast(
        [contents[name] for name in _MODEL_FILES]
    )
    return BatchedModel(
        lambda: _network_encoder(*files_bc.value), dimension, **settings
    )


def onnx_encoder(
    model_dir: str, window: int = 512, windows_per_run: int = 32
) -> Encoder:
    """A sentence encoder from ``model.onnx`` and ``tokenizer.json`` in a folder on the executors.

    A network that gives one vector per text gets all of the text's tokens, and its output is kept
    as it is. One that gives a vector per token is run on ``window`` tokens at a time, and their
    mean over the whole text is scaled to length 1. No text is cut off either way.
    """
    files = (Path(model_dir, name).read_bytes() for name in _MODEL_FILES)
    return _network_encoder(*files, window, windows_per_run)


def _network_encoder(
    model_bytes: bytes,
    tokenizer_bytes: bytes,
    window: int = 512,
    windows_per_run: int = 32,
) -> Encoder:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_padding()
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(model_bytes, options)

    def run_inference(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(ids) for ids in sequences])
        mask = np.arange(max(1, lengths.max())) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = [token for tokens in sequences for token in tokens]
        inputs = {
            "input_ids": ids,
            "attention_mask": mask * 1,
            "token_type_ids": ids * 0,
        }
        outputs = session.run(
            None, {node.name: inputs[node.name] for node in session.get_inputs()}
        )
        return outputs[0], mask

    def sum_hidden_states(windows: list[list[int]]) -> np.ndarray:
        hidden_states, mask = run_inference(windows)
        return (hidden_states * mask[:, :, None]).sum(axis=1)

    def encode_pooled(texts: list[str]) -> np.ndarray:
        # Batch only equal-length sequences, so padding cannot make one text affect another.
        sequences = [tokenizer.encode(text).ids for text in texts]
        lengths = np.array([len(ids) for ids in sequences])
        vectors = {}
        for length in np.unique(lengths):
            for rows in batched(np.flatnonzero(lengths == length), windows_per_run):
                vectors.update(
                    zip(rows, run_inference([sequences[row] for row in rows])[0])
                )
        return np.array([vectors[row] for row in range(len(texts))])

    def encode_by_window(texts: list[str]) -> np.ndarray:
        windows, offsets = [], []
        for encoding in map(tokenizer.encode, texts):
            offsets.append(len(windows))
            windows += [part.ids for part in (encoding, *encoding.overflowing)]
        sums = np.vstack(
            [sum_hidden_states(batch) for batch in batched(windows, windows_per_run)]
        )
        return normalize_rows(np.add.reduceat(sums, offsets))

    if len(session.get_outputs()[0].shape) == 2:
        tokenizer.no_truncation()
        return encode_pooled
    tokenizer.enable_truncation(window)
    return encode_by_window
