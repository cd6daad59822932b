"""Score toxicity with bag-of-subwords embeddings and a linear softmax classifier.

A word's vector is the sum of its character n-gram vectors (Bojanowski et al., "Enriching Word
Vectors with Subword Information", 2017), so an unseen misspelling or inflection shares most of its
n-grams with a known word. A text's vector is the mean of its word vectors. The embeddings and the
classifier are trained jointly on a size-limited sample; every text is then scored in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from stationflow.llm.arrays import slice_by_text_size
from stationflow.llm.corpus import deduplicate_by_key, select_texts, sanitize_text
from stationflow.llm.subwords import (
    SparseBags,
    stack_bags,
    build_subword_bags,
    build_word_bags,
)
from stationflow.operators.partitions import with_preceding_sum

THRESHOLD = 0.7

# Padding words included in every average, so that one word cannot dominate a short text's score.
_PADDING = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits, model size and training hyperparameters.

    Each class contributes a random sample of whole texts, up to `sample_bytes` in total including
    an overhead of `row_bytes` per text. `sparsity` zeroes the n-grams whose gradient is within the
    noise level. The noise estimate has a floor of `least_error` per text, which makes a few dozen
    toxic examples sufficient.
    """

    sample_bytes: int = 10 * 2**20
    row_bytes: int = 256
    buckets: int = 2**19
    dimensions: int = 8
    steps: int = 100
    rate: float = 0.8
    sparsity: float = 0.003
    least_error: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A binary toxicity classifier.

    `embeddings` has one row per n-gram bucket; `output` and `bias` have one column per class.
    """

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the `score` column (0 to 1) without a shuffle.

        Only `text` is read, and null texts are scored as empty. All rows and columns are preserved
        regardless of id, and empty input returns no rows.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            batches = slice_by_text_size([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [broadcast_model.value.predict(batch["text"]) for batch in batches]
                )
            )

        # Nondeterministic so the optimizer does not evaluate it for both a filter and the column.
        score_udf = arrow_udf(predict_batch, "double").asNondeterministic()
        return documents.withColumn("score", score_udf(sanitize_text()))

    def keep_clean(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, with their original columns."""
        nested = documents.select("text", struct("*").alias("row"))
        return self.score(nested).filter(col("score") < threshold).select("row.*")

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        vocabulary, word_bags = build_word_bags(texts, _PADDING)
        return self._chances(
            word_bags, build_subword_bags(vocabulary, len(self.embeddings))
        )

    def _chances(self, word_bags: SparseBags, subword_bags: SparseBags) -> np.ndarray:
        """Compute toxicity probabilities from word and subword bags.

        A two-class softmax depends only on the logit difference. Averaging is linear, so the
        difference is computed per bucket first and word vectors are never materialized.
        """
        bucket_margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        margins = word_bags.times(subword_bags.times(bucket_margins)) + (
            self.bias[1] - self.bias[0]
        )
        return 0.5 + 0.5 * np.tanh(margins.astype(np.float64) / 2)


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    Null labels and labels with no matching document are ignored; conflicting labels resolve to
    toxic. Null texts are treated as empty, and duplicate ids are deduplicated by keeping the
    maximum text. Other columns are ignored. With no training examples, every text scores 0.5.
    """
    sample, class_counts = _sample_training_data(documents, labels, config)
    rng = np.random.default_rng(config.seed)
    model = ToxicityModel(
        embeddings=np.zeros((config.buckets, config.dimensions), np.float32),
        output=rng.standard_normal((config.dimensions, 2), np.float32),
        bias=np.zeros(2, np.float32),
    )
    if len(sample):
        batches = slice_by_text_size(sample.to_batches())
        vocabulary, word_bags = stack_bags(
            [build_word_bags(batch["text"], _PADDING) for batch in batches]
        )
        targets = sample["toxic"].to_numpy()
        # Weight each class by the square root of its document count to upweight rare toxic texts.
        weights = np.sqrt(class_counts)[targets] / np.bincount(targets)[targets]
        subword_bags = build_subword_bags(vocabulary, config.buckets)
        _fit(model, word_bags, subword_bags, targets, weights / weights.sum(), config)
    return model


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[pa.Table, np.ndarray]:
    """Return a stratified training sample and the number of eligible documents per class.

    The sample is deterministic regardless of partitioning or row order.
    """
    texts = select_texts(documents)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    doc_sizes = texts.select(
        "doc_id",
        (octet_length("text") + config.row_bytes).alias("bytes"),
        xxhash64(lit(config.seed), "doc_id").alias("draw"),
    )
    eligible = doc_sizes.filter(col("bytes") <= config.sample_bytes)
    labelled = eligible.join(deduplicate_by_key(valid_labels, by="toxic"), "doc_id")
    cumulative_sizes = with_preceding_sum(
        labelled, ["toxic"], ["draw", "doc_id"], "bytes", "before"
    )
    class_counts = dict(cumulative_sizes.groupBy("toxic").count().collect())

    # At most `sample_bytes / row_bytes` ids per class are broadcast.
    selected = cumulative_sizes.filter(
        col("before") + col("bytes") <= config.sample_bytes
    )
    sample = texts.join(
        broadcast(selected.select("doc_id", "toxic")), "doc_id"
    ).toArrow()
    return sample.sort_by("doc_id"), np.array(
        [class_counts.get(label, 0) for label in (0, 1)]
    )


def _fit(
    model: ToxicityModel,
    word_bags: SparseBags,
    subword_bags: SparseBags,
    targets: np.ndarray,
    weights: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Minimize cross-entropy in place using full-batch Adam with a group lasso on the embeddings.

    The embedding gradient has rank one, so Adam tracks one scalar per bucket. The penalty scales
    with the error norm, as in the square-root lasso, but has a lower bound: otherwise a model that
    memorized the sample would have no error and no penalty, and would stay overfitted.
    """
    signs = np.array([-1, 1], np.float32)
    bucket_adam = _AdamState()
    output_adam = _AdamState()
    bias_adam = _AdamState()
    is_nonzero = np.zeros(config.buckets, bool)
    noise_floor = config.least_error * np.linalg.norm(weights)
    for _ in range(config.steps):
        errors = ((model._chances(word_bags, subword_bags) - targets) * weights).astype(
            np.float32
        )
        bucket_grad = subword_bags.transposed_times(word_bags.transposed_times(errors))
        output_grad = np.outer(bucket_grad @ model.embeddings, signs)
        contrast = model.output @ signs

        momentum, rms = bucket_adam.update(bucket_grad)
        penalty = config.sparsity * max(np.linalg.norm(errors), noise_floor)
        active_buckets = np.flatnonzero(is_nonzero | (np.abs(momentum) > penalty))
        step_sizes = config.rate / rms[active_buckets]
        updated = model.embeddings[active_buckets]
        updated -= np.outer(
            step_sizes * momentum[active_buckets], contrast / np.linalg.norm(contrast)
        )
        norms = np.linalg.norm(updated, axis=1)
        shrunk_norms = np.maximum(norms - step_sizes * penalty, 0)
        model.embeddings[active_buckets] = (
            updated * (shrunk_norms / np.maximum(norms, 1e-30))[:, None]
        )
        is_nonzero[active_buckets] = shrunk_norms > 0

        model.output[:] -= (
            config.rate / 20 * np.divide(*output_adam.update(output_grad))
        )
        model.bias[:] -= (
            config.rate / 4 * np.divide(*bias_adam.update(errors.sum() * signs))
        )


class _AdamState:
    """Adam's running estimates of a gradient's first and second moments."""

    def __init__(self) -> None:
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def update(self, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.99**self._steps))
        return self._mean / (1 - 0.9**self._steps), rms + 1e-12
