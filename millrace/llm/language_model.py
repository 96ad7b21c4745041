"""Score documents with a causal self-attention model trained on the corpus itself.

The corpus is encoded once, and subword counts over all training text determine the output Huffman
tree. Training uses local SGD with model averaging: after a short shared warm-up, each task runs one
epoch over its partition, and the resulting models are averaged, weighted by token count. Every
training token is used, and only the averaged weights leave the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.attention import (
    ForwardPass,
    HuffmanTree,
    Weights,
    ContextWindows,
    adagrad_step,
    initial_weights,
)
from millrace.llm.subwords import SubwordEncoder
from millrace.llm.tasks import Batches, apply_text_udf, reduce_arrays

_SCORED_TOKENS = 1 << 17

# Use larger slices than usual because each distinct word is looked up once per slice.
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model dimensions and training hyperparameters.

    Each window holds `context` tokens. During scoring, consecutive windows share `overlap` tokens.
    Warm-up uses smaller batches on `warm_up_documents` documents sampled by hash.
    """

    width: int = 12
    context: int = 16
    overlap: int = 4
    learning_rate: float = 0.2
    batch_tokens: int = 32768
    warm_up_documents: int = 256
    warm_up_batch_tokens: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context:
            raise ValueError("overlap must be less than context, and not negative")


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained model. The tree's last id is reserved as the BOS/EOS token of every text."""

    settings: LanguageModelConfig
    tree: HuffmanTree
    weights: np.ndarray


def subword_ids(encoder: SubwordEncoder) -> Column:
    """Encode the full `text` as packed binary token ids. Null or blank text yields no ids.

    Pre-tokenization matches the unigram baseline: split on ASCII whitespace and lowercase A-Z.
    Each word is encoded with a leading space, so its ids do not depend on its position.
    """
    id_dtype = _id_type(encoder.vocabulary_size + 1)

    def encode_texts(texts: pa.Array) -> pa.Array:
        words, offsets = arrays.split_words(pc.ascii_lower(texts))
        distinct, indices = arrays.dictionary_encode(words)
        ids, word_offsets = encoder.encode(
            pc.binary_join_element_wise("", distinct, " ")
        )
        ids, word_offsets = arrays.take_rows(
            ids.astype(id_dtype), word_offsets, indices
        )
        return arrays.binary_array(ids, word_offsets[offsets] * id_dtype.itemsize)

    return apply_text_udf(encode_texts, "binary", _SLICE_BYTES)


def fit_language_model(
    encoded: DataFrame,
    vocabulary_size: int,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> LanguageModel:
    """Train a model on all rows of the `ids` column produced by `subword_ids`.

    The input is scanned three times, so materialize it first. Rows are not deduplicated. With
    empty input, the model assigns roughly equal probability to all ids.
    """
    encoded = encoded.select("ids")
    tree = HuffmanTree.build(_count_ids(encoded, vocabulary_size + 1))
    weights = initial_weights(tree, config.width, config.seed)
    state = np.stack([weights, np.zeros_like(weights)])
    sample = encoded.orderBy(F.xxhash64("ids")).limit(config.warm_up_documents)
    state = _train_epoch(sample, tree, state, config, config.warm_up_batch_tokens)
    state = _train_epoch(encoded, tree, state, config, config.batch_tokens)
    return LanguageModel(config, tree, state[0])


def log10_probability(spark: SparkSession, model: LanguageModel) -> Column:
    """Return the log10 probability of each sequence in `ids` (from `subword_ids`), including EOS.

    Every token is scored once, regardless of text length. An empty text is scored on EOS alone,
    and ids unseen in training have a small nonzero probability, so the score is always finite.
    """
    model_bc = spark.sparkContext.broadcast(
        (model.tree.leaves, model.tree.edges, model.weights)
    )
    config = model.settings

    def score(packed: pa.Array) -> pa.Array:
        leaves, edges, flat_weights = model_bc.value
        weights = Weights.viewing(flat_weights, edges, config.width)
        scores = []
        for windows in _windows(packed, leaves, config.context, config.overlap):
            batches = windows.batches(_SCORED_TOKENS, np.arange(len(windows.owner)))
            sums = [
                ForwardPass(weights, edges, b).log_probabilities().sum(axis=1)
                for b in batches
            ]
            scores.append(np.bincount(windows.owner, np.concatenate(sums)))
        return pa.array(np.concatenate(scores) / np.log(10))

    return F.arrow_udf(score, "double")("ids")


def _count_ids(encoded: DataFrame, n_ids: int) -> np.ndarray:
    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for ids, _ in _unpack_ids(batch["ids"], n_ids):
                counts += np.bincount(ids, minlength=n_ids)
        return counts

    return reduce_arrays(encoded, count_partition, np.add, np.zeros(n_ids, np.int64))


def _train_epoch(
    encoded: DataFrame,
    tree: HuffmanTree,
    state: np.ndarray,
    config: LanguageModelConfig,
    batch_tokens: int,
) -> np.ndarray:
    """Train one epoch and return the updated `state`: stacked weights and squared gradient sums."""
    model_bc = encoded.sparkSession.sparkContext.broadcast(
        (tree.leaves, tree.edges, state)
    )

    def train_partition(batches: Batches) -> np.ndarray:
        leaves, edges, initial_state = model_bc.value
        local_state, n_tokens = initial_state.copy(), 0
        weights, squared_grads = (
            Weights.viewing(flat, edges, config.width) for flat in local_state
        )
        rng = np.random.default_rng(config.seed)
        for batch in batches:
            for windows in _windows(batch["ids"], leaves, config.context, overlap=0):
                n_tokens += np.count_nonzero(windows.is_scored)
                for minibatch in windows.batches(
                    batch_tokens, rng.permutation(len(windows.owner))
                ):
                    forward = ForwardPass(weights, edges, minibatch, for_learning=True)
                    adagrad_step(weights, squared_grads, forward, config.learning_rate)
        # Return deltas: they are mostly zeros, so they compress well in the shuffle.
        return np.append(
            (local_state - initial_state) * np.float32(n_tokens), np.float32(n_tokens)
        )

    sums = reduce_arrays(
        encoded, train_partition, np.add, np.zeros(state.size + 1, np.float32)
    )
    model_bc.destroy()
    return state + sums[:-1].reshape(state.shape) / max(sums[-1], 1)


def _id_type(n_ids: int) -> np.dtype:
    return np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")


def _unpack_ids(
    packed: pa.Array, n_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    id_dtype = _id_type(n_ids)
    for row_slice in arrays.slices_by_size(pc.binary_length(packed).to_numpy()):
        data, offsets = arrays.unpack_binary_array(packed[row_slice])
        yield data.view(id_dtype), offsets // id_dtype.itemsize


def _windows(
    packed: pa.Array, leaves: np.ndarray, context: int, overlap: int
) -> Iterator[ContextWindows]:
    for ids, offsets in _unpack_ids(packed, len(leaves)):
        yield ContextWindows.over(leaves[ids], offsets, leaves[-1], context, overlap)
