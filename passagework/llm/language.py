"""Language identification by averaged subword embeddings and a softmax (Joulin et al., 2017)."""

from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.llm.arrays import (
    as_lists,
    as_structs,
    list_offsets,
    lengths_to_offsets,
    get_utf8_buffers,
)
from passagework.llm.frames import (
    BroadcastValue,
    sliced_udf,
    text_column,
    with_struct_fields,
)
from passagework.llm.sampling import sample_labelled_rows
from passagework.sources.scratch import Scratch

UNDETERMINED = "und"

_BAG_SCHEMA = "buckets array<int>, counts array<float>"
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_EVERY = 5

Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes each word's n-grams of up to ``longest`` characters into ``2 ** bits`` buckets.

    Text is lower-cased and split on non-letter ASCII characters. N-grams include word boundaries.
    """

    longest: int = 4
    bits: int = 17

    def bags(self, texts: pa.Array) -> list[Bag]:
        """Return the bucket ids and counts of each full text, empty if it has no letters."""
        lowered = pc.utf8_lower(texts.cast(pa.string()))
        padded = pc.binary_join_element_wise(" ", lowered, " ", "").fill_null("")
        encoded = get_utf8_buffers(padded)[0].tobytes().decode().encode("utf-32-le")
        codepoints = np.frombuffer(encoded, np.uint32)
        in_word = (codepoints > 0x7F) | (
            (codepoints >= ord("a")) & (codepoints <= ord("z"))
        )
        codepoints = np.where(in_word, codepoints, _SPACE)

        sentinel = 1 << self.bits
        buckets = np.full((self.longest, len(codepoints)), sentinel, np.int32)
        hashes = codepoints * _HASH_MULTIPLIER
        valid = in_word
        for shift, row in enumerate(buckets):
            if shift:
                hashes = (
                    (hashes ^ (hashes >> 15))[:-1] + codepoints[shift:]
                ) * _HASH_MULTIPLIER
            if shift == 1:
                valid = in_word[:-1] | in_word[1:]
            elif shift > 1:
                valid = valid[:-1] & in_word[shift - 1 : -1]
            np.copyto(
                row[: len(hashes)],
                (hashes >> 32 - self.bits).view(np.int32),
                where=valid,
            )

        bags = []
        offsets = lengths_to_offsets(np.asarray(pc.utf8_length(padded))).tolist()
        letter_mask = pc.match_substring_regex(padded, r"\pL").to_pylist()
        for (start, end), has_letter in zip(pairwise(offsets), letter_mask):
            text_buckets = buckets[:, start : end if has_letter else start]
            ids, counts = np.unique(text_buckets, return_counts=True)
            bags.append(
                (ids[ids < sentinel], counts[ids < sentinel].astype(np.float32))
            )
        return bags

    def to_arrow(self, texts: pa.Array) -> pa.StructArray:
        bags = self.bags(texts)
        offsets = lengths_to_offsets([len(buckets) for buckets, _ in bags])
        buckets, counts = (
            as_lists(np.concatenate(arrays), offsets) for arrays in zip(*bags)
        )
        return as_structs(buckets=buckets, counts=counts)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one embedding per subword bucket, a linear layer and output calibration.

    Logits are multiplied by ``sharpness * n / (n + half_evidence)`` for a text of n subwords, so
    short texts get lower confidence than long ones. Model size is independent of corpus size.
    """

    languages: tuple[str, ...]
    subwords: SubwordHasher
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0

    def logits(self, bags: list[Bag]) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's uncalibrated logits, and the subword counts as a column vector."""
        sums = np.array(
            [counts @ self.embeddings.take(buckets, 0) for buckets, counts in bags]
        )
        n_subwords = np.array(
            [[max(counts.sum(), 1)] for _, counts in bags], np.float64
        )
        return (sums / n_subwords) @ self.output, n_subwords

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * self.sharpness * n_subwords / (n_subwords + self.half_evidence)
        )

    def predict(self, texts: pa.Array, min_confidence: float) -> pa.StructArray:
        bags = self.subwords.bags(texts)
        has_letter = np.array([len(buckets) > 0 for buckets, _ in bags], bool)
        labels = np.full(len(bags), UNDETERMINED, object)
        scores = np.zeros(len(bags))
        if self.languages and bags:
            probabilities = self.probabilities(*self.logits(bags))[has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1).round(6)
        uncertain = (scores < min_confidence) & bool(self.languages)
        return as_structs(
            lang_pred=pa.array(labels, pa.string()),
            score=scores,
            rejected=~has_letter | uncertain,
        )


def train_language_model(
    documents: DataFrame,
    *,
    sample_size: int = 4000,
    subwords: SubwordHasher = SubwordHasher(),
    dimension: int = 16,
    steps: int = 8000,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model to the columns ``text`` and ``lang`` by stochastic gradient descent.

    Uses at most ``sample_size`` full texts, balanced across languages; only their bags of subwords
    are collected to the driver. A fifth are held out to calibrate the probabilities. Texts are
    deduplicated, and rows with a null ``lang`` or no letters are ignored. If no rows remain, the
    returned model has no languages.
    """
    key = F.when(text_column().rlike(r"\p{L}"), F.xxhash64(text_column()))
    labelled = documents.select(
        key.alias("key"),
        F.col("lang").cast("string").alias("label"),
        text_column().alias("text"),
    )
    with Scratch(documents.sparkSession) as scratch:
        sampled_keys = sample_labelled_rows(labelled, sample_size, True, scratch)
        sample = labelled.join(sampled_keys, ["key", "label"]).dropDuplicates(
            ["key", "label"]
        )
        bag = sliced_udf(subwords.to_arrow, _BAG_SCHEMA)("text").alias("bag")
        table = (
            sample.select("key", "label", bag).select("key", "label", "bag.*").toArrow()
        )
    examples = sorted(_build_examples(table), key=lambda example: example[:2])
    languages = tuple(sorted({label for label, _, _ in examples}))

    training, held_out = [], []
    for label_index, language in enumerate(languages):
        language_bags = (bag for label, _, bag in examples if label == language)
        for position, bag in enumerate(language_bags, start=1):
            (training if position % _CALIBRATION_EVERY else held_out).append(
                (bag, label_index)
            )

    rng = np.random.default_rng(seed)
    # Initialise embeddings to zero so that subwords unseen in training favour no language.
    embeddings = np.zeros((1 << subwords.bits, dimension), np.float32)
    output = rng.normal(0, dimension**-0.5, (dimension, len(languages))).astype(
        np.float32
    )
    model = LanguageModel(languages, subwords, embeddings, output)
    if not languages:
        return model
    _run_sgd(model, training, steps, learning_rate, rng)
    return _calibrate(model, held_out or training)


def identify_language(
    documents: DataFrame, model: LanguageModel, min_confidence: float = 0.6
) -> DataFrame:
    """Classify each text, adding ``lang_pred``, ``score`` (calibrated probability), ``rejected``.

    Predictions below ``min_confidence`` are rejected, to catch mixed-language texts and unknown
    scripts. Null texts and texts without letters are labelled ``und``, scored 0 and rejected. A
    model with no languages labels every text ``und`` but rejects only those two cases. Ties are
    broken by language name, and duplicate rows get identical results.
    """
    broadcast_model = BroadcastValue(documents.sparkSession, model)

    def predict(texts: pa.Array) -> pa.StructArray:
        return broadcast_model.value.predict(texts, min_confidence)

    predict_udf = sliced_udf(
        predict, _PREDICTION_SCHEMA, budget=1 << 17
    ).asNondeterministic()
    return with_struct_fields(documents, predict_udf(text_column()))


def _build_examples(table: pa.Table) -> list[tuple[str, int, Bag]]:
    examples = []
    for batch in table.to_batches():
        split_indices = list_offsets(batch["buckets"])[1:-1]
        columns = batch["buckets"], batch["counts"]
        arrays = (
            np.split(np.asarray(column.flatten()), split_indices) for column in columns
        )
        examples += zip(
            batch["label"].to_pylist(), batch["key"].to_pylist(), zip(*arrays)
        )
    return [(label, key, bag) for label, key, bag in examples if len(bag[0])]


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _run_sgd(
    model: LanguageModel,
    examples: list[tuple[Bag, int]],
    steps: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy one example at a time, decaying the learning rate linearly to zero."""
    embeddings = model.embeddings
    output = model.output
    epochs = [rng.permutation(len(examples)) for _ in range(-(-steps // len(examples)))]
    for step, example_index in enumerate(np.concatenate(epochs)[:steps]):
        (buckets, counts), label_index = examples[example_index]
        weights = counts / counts.sum()
        vectors = embeddings.take(buckets, 0)
        hidden = weights @ vectors
        error = _softmax(hidden @ output)
        error[label_index] -= 1
        error *= learning_rate * (1 - step / steps)
        # Normalise both updates so that long and short texts change the logits by the same amount.
        hidden_grad = output @ error / max(1.0, np.square(output).sum(axis=0).max())
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), hidden_grad
        )
        output -= np.outer(hidden / (1 + hidden @ hidden), error)


def _calibrate(model: LanguageModel, examples: list[tuple[Bag, int]]) -> LanguageModel:
    """Fit temperature scaling. As in Platt scaling, label smoothing depends on the sample size."""
    bags, labels = zip(*examples)
    logits, n_subwords = model.logits(list(bags))
    smoothing = 1 / (len(bags) + 2)
    n_languages = len(model.languages)
    targets = (
        np.eye(n_languages)[list(labels)] * (1 - smoothing) + smoothing / n_languages
    )

    def cross_entropy(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, n_subwords) + 1e-300)
        ).sum()

    grid = product(np.geomspace(1 / 8, 8, 37).tolist(), (0.0, 4.0, 16.0, 64.0))
    candidates = (
        replace(model, sharpness=scale, half_evidence=half) for scale, half in grid
    )
    return min(candidates, key=cross_entropy)
