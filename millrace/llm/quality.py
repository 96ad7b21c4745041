"""A quality classifier on learned subword embeddings.

Based on Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification"
(EACL 2017). Words, word bigrams and character n-grams are hashed to rows of an embedding table.
Each document's embeddings are mean-pooled, and a softmax layer maps the result to the two labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.hashing import (
    MULTIPLIER,
    ngram_hashes,
    padded_code_points,
    splitmix64_mix,
    word_hashes,
)
from millrace.llm.tasks import Batches, apply_text_udf
from millrace.session import save_temporary

_N_LABELS = 2
_WEIGHTS_SCHEMA = "embeddings binary, output binary, bias binary"


@dataclass(frozen=True)
class QualityModelConfig:
    """Model dimensions and training hyperparameters.

    Training runs `updates` steps of stochastic gradient descent in a single task, over at most
    `max_examples` labelled documents sampled by hash. Fewer are used if their features would
    exceed `max_feature_bytes`. Both learning rates decay linearly to zero.
    """

    bucket_bits: int = 18
    width: int = 8
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    max_examples: int = 4000
    max_feature_bytes: int = 128 << 20
    updates: int = 12_000
    embedding_rate: float = 10.0
    output_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """The `embeddings` of the hash buckets, and the softmax layer's `output` weights and `bias`."""

    settings: QualityModelConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: QualityModelConfig = QualityModelConfig(),
) -> QualityModel:
    """Train on full document texts, using `labels` that map a `doc_id` to a `label` of 0 or 1.

    Other labels and null ids are ignored. Duplicate rows count once, and a document with both
    labels is an example of each class. With no training examples, the model scores every text 0.5.
    """
    sort_key = F.xxhash64("doc_id", "label", F.lit(config.seed)).alias("order")
    sampled_labels = save_temporary(
        labels.filter(F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
        .join(documents.select("doc_id"), "doc_id", "semi")
        .select("doc_id", "label", sort_key)
        .orderBy("order")
        .limit(config.max_examples)
    )
    features = apply_text_udf(
        lambda texts: _build_feature_bags(texts, config),
        "buckets array<int>, shares array<float>",
    )
    weight_rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("order", "text").alias("order"), "label", features.alias("bag")
        )
        .select("order", "label", "bag.*")
        .dropDuplicates(["order"])
        .orderBy("order")
        .limit(config.max_examples)
        .coalesce(1)
        .mapInArrow(lambda batches: _train_partition(batches, config), _WEIGHTS_SCHEMA)
        .collect()
    )
    if not weight_rows:
        return _initial_model(config)
    embeddings, output, bias = (
        np.frombuffer(buffer, np.float32) for buffer in weight_rows[0]
    )
    return QualityModel(
        config,
        embeddings.reshape(-1, config.width),
        output.reshape(-1, _N_LABELS),
        bias,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each input row's `doc_id` and `score`, the probability of label 1 for its full text.

    Null, empty and blank texts have no features, so their score depends only on the bias.
    """
    # Mean pooling commutes with the linear layer, so broadcast only one logit weight per bucket.
    weight_diff = model.output[:, 1] - model.output[:, 0]
    bucket_weights = documents.sparkSession.sparkContext.broadcast(
        model.embeddings @ weight_diff
    )
    config = model.settings
    bias = float(model.bias[1] - model.bias[0])

    def score_batch(texts: pa.Array) -> pa.Array:
        logits = _HashedFeatures(texts, config).means(bucket_weights.value) + bias
        return pa.array((1 + np.tanh(logits / 2)) / 2)

    return documents.select(
        "doc_id", apply_text_udf(score_batch, "double").alias("score")
    )


class _HashedFeatures:
    """Hashed features for a batch of texts. Each distinct word's buckets are computed once."""

    def __init__(self, texts: pa.Array, config: QualityModelConfig) -> None:
        words, self._offsets = arrays.split_words(texts)
        unique_words, self._which = arrays.dictionary_encode(words)
        hashes = word_hashes(unique_words)
        code_points, lengths = padded_code_points(unique_words)
        ngrams = ngram_hashes(
            code_points, arrays.row_indices(lengths), config.gram_lengths
        )
        feature_hashes, word_indices = zip(
            (hashes.astype(np.uint32), np.arange(len(hashes))), *ngrams
        )
        self._parts = np.concatenate(feature_hashes) >> 32 - config.bucket_bits
        self._part_owner = np.concatenate(word_indices)

        # Hash each bigram by the difference of its word hashes. All immediately repeated words then
        # share one bucket, so what the model learns about repetition generalizes to unseen words.
        current = hashes[self._which]
        previous = np.roll(current, 1)
        previous[self._offsets[:-1][np.diff(self._offsets) > 0]] = 0
        bigram_hashes = splitmix64_mix(current - previous + MULTIPLIER)
        self._pairs = (bigram_hashes >> 64 - config.bucket_bits).astype(np.uint32)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of `values` over each text's buckets, or zero for a text with none."""
        word_sums = np.bincount(self._part_owner, values[self._parts])
        feature_counts = np.bincount(self._part_owner) + 1
        sums = arrays.row_sums(
            word_sums[self._which] + values[self._pairs], self._offsets
        )
        return sums / np.maximum(
            arrays.row_sums(feature_counts[self._which], self._offsets), 1
        )

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets across all texts and their relative frequencies."""
        counts = np.append(
            np.bincount(self._which)[self._part_owner], np.ones(len(self._pairs))
        )
        buckets, inverse = np.unique(
            np.append(self._parts, self._pairs), return_inverse=True
        )
        freqs = np.bincount(inverse, counts) / max(counts.sum(), 1)
        return buckets.astype(np.int32), freqs.astype(np.float32)


def _build_feature_bags(texts: pa.Array, config: QualityModelConfig) -> pa.Array:
    bags = (
        _HashedFeatures(texts[row : row + 1], config).bag() for row in range(len(texts))
    )
    buckets, freqs = zip(*bags)
    return arrays.struct_array(buckets=pa.array(buckets), shares=pa.array(freqs))


def _initial_model(config: QualityModelConfig) -> QualityModel:
    output = np.random.default_rng(config.seed).standard_normal(
        (config.width, _N_LABELS)
    )
    embeddings = np.zeros((1 << config.bucket_bits, config.width), np.float32)
    scaled_output = (output / config.width**0.5).astype(np.float32)
    return QualityModel(
        config, embeddings, scaled_output, np.zeros(_N_LABELS, np.float32)
    )


def _collect_examples(
    batches: Batches, max_bytes: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    examples = []
    for batch in batches:
        buckets, offsets = arrays.unpack_list_array(batch["buckets"])
        freqs, _ = arrays.unpack_list_array(batch["shares"])
        for label, (start, end) in zip(batch["label"].to_pylist(), pairwise(offsets)):
            max_bytes -= buckets[start:end].nbytes + freqs[start:end].nbytes
            if max_bytes >= 0:
                examples.append((label, buckets[start:end], freqs[start:end]))
    return examples


def _train_partition(
    batches: Batches, config: QualityModelConfig
) -> Iterator[pa.RecordBatch]:
    model = _initial_model(config)
    examples = _collect_examples(batches, config.max_feature_bytes)
    embeddings = model.embeddings
    output = model.output
    bias = model.bias
    sample_order = np.random.default_rng(config.seed).permutation(
        config.updates if examples else 0
    )
    for step, sample_idx in enumerate(sample_order):
        label, buckets, freqs = examples[sample_idx % len(examples)]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        pooled = freqs @ bucket_embeddings
        logits = pooled @ output + bias
        grad_logits = np.exp(logits - logits.max())
        grad_logits /= grad_logits.sum()
        grad_logits[label] -= 1
        grad_logits *= 1 - step / config.updates
        # Long texts have many small frequencies; L2-normalize so they count as much as short ones.
        step_sizes = freqs * (config.embedding_rate / max(np.linalg.norm(freqs), 1e-9))
        embeddings[buckets] = bucket_embeddings - np.outer(
            step_sizes, output @ grad_logits
        )
        output -= (
            config.output_rate * np.outer(pooled, grad_logits) / (1 + pooled @ pooled)
        )
        bias -= config.output_rate * grad_logits
    weights = {"embeddings": embeddings, "output": output, "bias": bias}
    yield pa.record_batch(
        {name: [values.tobytes()] for name, values in weights.items()}
    )
