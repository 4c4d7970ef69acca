"""Score text quality with logistic regression on hashed word n-grams.

Training uses follow-the-regularised-leader (FTRL) updates (McMahan et al., 2013). Executors train on shards of the
examples in parallel, and the optimiser states are averaged after each epoch.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from costlane.llm import arrays
from costlane.llm.frames import salt, materialise
from costlane.llm.words import Words
from costlane.operators.groups import aggregate_by_key

_NGRAM_BASE = np.uint64(0x8EBC6AF09C88C6E3)
_CONSTANT_FEATURES = 64

# Averaged weights move only as far from zero as a single shard's do, so small shards leave every score near the prior.
_MIN_SHARD_EXAMPLES = 250


@dataclass(frozen=True)
class NgramFeatures:
    """Hashes a text's word n-grams and word-shape n-grams into ``2**bits`` features.

    A word shape encodes either that the word repeats the previous one, or its first and last character classes, which
    generalises to out-of-vocabulary words. Feature values are square roots of relative frequencies, which normalises
    for text length.
    """

    longest: int = 2
    bits: int = 18

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR feature indices, values and row offsets. Each row has an intercept (index 0) and a length feature."""
        words = Words(texts)
        text_indices = arrays.offsets_to_parent_indices(words.bounds)
        rows = np.arange(len(texts))
        row_keys = text_indices << self.bits
        hashes = words.hashes()
        keys = []
        for unigrams in (hashes, _hash_word_shapes(words, hashes)):
            ngrams = unigrams
            for size in range(1, self.longest + 1):
                in_same_text = text_indices[: len(ngrams)] == text_indices[size - 1 :]
                keys.append(
                    (
                        row_keys[size - 1 :]
                        | (ngrams >> (64 - self.bits)).view(np.int64)
                    )[in_same_text]
                )
                ngrams = ngrams[:-1] * _NGRAM_BASE + unigrams[size:]
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(arrays.run_start_mask(keys))
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts]
        values = np.sqrt(counts / words.counts[keys >> self.bits])
        offsets = np.searchsorted(keys, rows << self.bits)

        # The intercept and length features use reserved indices below the hashed features.
        constants = np.column_stack([0 * rows, 1 + np.frexp(words.counts)[1]]).ravel()
        positions = np.repeat(offsets, 2)
        indices = np.insert(
            _CONSTANT_FEATURES + (keys & (2**self.bits - 1)), positions, constants
        )
        return (
            indices,
            np.insert(values, positions, 1.0),
            np.append(offsets + 2 * rows, len(indices)),
        )

    @property
    def size(self) -> int:
        return _CONSTANT_FEATURES + 2**self.bits


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per feature."""

    features: NgramFeatures
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of label 1 for the full ``text``. Null text is treated as empty."""
        features = self.features
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = (
                features(texts[chunk]) for chunk in arrays.iter_batch_slices(texts)
            )
            logits = [
                np.add.reduceat(weights.value[indices] * values, offsets[:-1])
                for indices, values, offsets in batches
            ]
            return pa.array(_sigmoid(np.concatenate(logits)))

        # Mark the UDF nondeterministic so the optimiser does not duplicate it into every filter on its result.
        return docs.withColumn("score", score_texts.asNondeterministic()("text"))


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-Proximal optimiser. Its state is two accumulators per feature, ``z`` and ``n``.

    Attributes:
        rate, smoothing: a feature's learning rate is ``rate / (smoothing + sqrt(n))``; ``n`` sums its squared gradients.
        l1, l2: regularisation strengths. The L1 penalty keeps the weights of rare features at zero.
    """

    features: NgramFeatures = NgramFeatures()
    rate: float = 2.0
    smoothing: float = 0.5
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.smoothing + np.sqrt(n)) / self.rate + self.l2
        )

    def learn(
        self, state: np.ndarray, texts: pa.Array, labels: np.ndarray
    ) -> np.ndarray:
        """Run one epoch of per-example updates and return the new state."""
        z, n = state = state.astype(float)
        for chunk in arrays.iter_batch_slices(texts):
            features, values, offsets = self.features(texts[chunk])
            for label, (start, end) in zip(labels[chunk], pairwise(offsets.tolist())):
                indices = features[start:end]
                x = values[start:end]
                old_n = n[indices]
                weights = self.weights(z[indices], old_n)
                gradient = (_sigmoid(weights @ x) - label) * x
                n[indices] = new_n = old_n + gradient**2
                z[indices] += (
                    gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.rate * weights
                )
        return state.astype(np.float32)


def train(
    docs: DataFrame,
    labels: DataFrame,
    optimiser: Ftrl = Ftrl(),
    max_examples: int = 40_000,
    epochs: int = 2,
    max_shards: int = 12,
) -> QualityModel:
    """Train a model to predict the binary ``label`` of each ``doc_id`` from its text alone. Training is deterministic.

    At most ``max_examples`` labelled documents are sampled by a hash of their ids. Labels other than 0 and 1 are
    ignored. Duplicate ids use the mean label and the lexicographically smallest text. With no training examples,
    every score is 0.5.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    shard_count = max(min(examples.count() // _MIN_SHARD_EXAMPLES, max_shards), 1)
    shards = examples.groupBy(salt("turn", lit(shard_count)))

    def run_epoch(initial_state: Broadcast) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("turn")
            new_state = optimiser.learn(
                initial_state.value,
                shard["text"].combine_chunks(),
                shard["label"].to_numpy(),
            )
            return pa.table({"state": [new_state.tobytes()]})

        states = sorted(
            row.state
            for row in shards.applyInArrow(train_shard, "state binary").collect()
        )
        initial_state.unpersist()
        return np.mean(
            [np.frombuffer(buf, np.float32).reshape(2, -1) for buf in states]
            or [initial_state.value],
            axis=0,
        )

    state = np.zeros((2, optimiser.features.size), np.float32)
    for _ in range(epochs):
        state = run_epoch(docs.sparkSession.sparkContext.broadcast(state))
    return QualityModel(optimiser.features, optimiser.weights(*state))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = docs.select("doc_id", "text")
    id_hash = xxhash64(col("doc_id").cast("long"))
    mean_labels = aggregate_by_key(
        labels.filter("label in (0, 1)"), ["doc_id"], label=avg("label")
    )
    sample = materialise(
        mean_labels.join(texts, "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(max_examples)
    )
    examples = texts.join(broadcast(sample), "doc_id").groupBy(
        id_hash.alias("turn"), "label"
    )
    return materialise(examples.agg(F.min("text").alias("text")))


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    char_classes = np.arange(256)
    for first, last in ("az", "AZ", "09", "\x80\xff"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    is_repeat = ~arrays.run_start_mask(hashes)
    is_repeat[words.bounds[:-1][words.counts > 0]] = False
    shapes = (
        char_classes[words.data[words.starts]] << 9
        | char_classes[words.data[words.ends - 1]] << 1
    )
    return arrays.mix64(np.where(is_repeat, 1, shapes))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
