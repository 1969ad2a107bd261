"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are unigrams and bigrams of words and word shapes. Shapes let the model detect low-quality text made
of out-of-vocabulary words. Each shard of the examples runs the online updates of McMahan et al. (2013), and the
optimiser states are averaged across shards after every pass.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreglass.llm.batches import (
    get_utf8_buffers,
    hash_strings,
    to_list_array,
    mix,
    split_words,
    with_computed_columns,
)
from foreglass.llm.columns import clean_utf8
from foreglass.llm.joins import Lookup
from foreglass.runtime import cached, repartition_if_small

QUALITY_THRESHOLD = 0.7
_STATE_PARTS = 16

# Character classes for word-shape features. Non-ASCII bytes form one additional class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal optimiser with L1 and L2 regularisation.

    ``alpha`` scales the learning rate and ``beta`` smooths it. The state consists of the accumulators ``z`` and ``n``.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        return (
            -np.sign(z)
            * (abs(z) - self.l1).clip(min=0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update ``z`` and ``n`` in place from one training example."""
        n_old = n[indices]
        weights = self.weights(z[indices], n_old)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[indices] = n_new = n_old + gradient**2
        z[indices] += (
            gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_features: int = 1 << 18,
    n_passes: int = 3,
    n_shards: int = 4,
    optimiser: FtrlOptimiser = FtrlOptimiser(),
) -> np.ndarray:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``quality`` label of 0 or 1, and return the weights.

    At most ``max_examples`` labelled ids are sampled by hash. The result does not depend on how the input is
    partitioned. Rows with a null id are ignored, duplicate rows count once, and conflicting labels are averaged.
    If there are no training examples, all weights are 0.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = Lookup(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples),
        "examples",
    )

    def vectorise(texts: pa.StringArray) -> list:
        row_indices, indices, values = _extract_features(texts, n_features)
        lengths = np.bincount(row_indices, minlength=len(texts))
        return [
            to_list_array(indices.astype(np.int32), lengths),
            to_list_array(values.astype(np.float32), lengths),
        ]

    texts = sampled_labels.join(docs.select("doc_id", "text"), "doc_id").distinct()
    shards = texts.repartitionById(n_shards, F.pmod(F.hash("doc_id"), F.lit(n_shards)))
    ordered = shards.sortWithinPartitions(F.xxhash64("doc_id", "text"))
    examples = with_computed_columns(
        ordered,
        [clean_utf8("text")],
        "indices array<int>, values array<float>",
        vectorise,
    )
    state = np.zeros((2, n_features))
    with cached(examples.select("indices", "values", "label")) as examples:
        for _ in range(n_passes if sampled_labels.n_rows else 0):
            state = _train_one_pass(examples, state, optimiser)
    return optimiser.weights(*state)


def _train_one_pass(
    examples: DataFrame, initial_state: np.ndarray, optimiser: FtrlOptimiser
) -> np.ndarray:
    """Run one training pass on each shard and return the mean optimiser state.

    States are averaged in chunks on the executors, so only one state is collected to the driver.
    """

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, n_seen = initial_state.copy(), 0
        for batch in batches:
            n_seen += len(batch)
            for indices, values, label in zip(*batch.columns):
                optimiser.update(
                    *state,
                    indices.values.to_numpy(),
                    values.values.to_numpy(),
                    label.as_py(),
                )
        if n_seen:
            parts = [
                part.tobytes() for part in np.array_split(state.ravel(), _STATE_PARTS)
            ]
            yield pa.record_batch({"part": list(range(_STATE_PARTS)), "state": parts})

    def average_states(shards: pa.Table) -> pa.Table:
        states = [
            np.frombuffer(state)
            for state in shards.sort_by("shard")["state"].to_pylist()
        ]
        return pa.table(
            {"part": shards["part"][:1], "state": [np.mean(states, axis=0).tobytes()]}
        )

    schema = "part long, state binary"
    shard_states = examples.mapInArrow(train_shard, schema).withColumn(
        "shard", F.spark_partition_id()
    )
    means = sorted(
        shard_states.groupBy("part").applyInArrow(average_states, schema).collect()
    )
    return np.concatenate([np.frombuffer(row.state) for row in means]).reshape(
        initial_state.shape
    )


def score(
    docs: DataFrame, weights: np.ndarray, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and the ``predicted`` label.

    ``predicted`` is 1 if ``score >= threshold``. A null or empty text is scored by the intercept alone. Rows are
    scored independently, and existing ``score`` and ``predicted`` columns are overwritten.
    """

    def predict(texts: pa.StringArray) -> list:
        row_indices, indices, values = _extract_features(texts, len(weights))
        scores = _sigmoid(
            np.bincount(row_indices, weights[indices] * values, len(texts))
        )
        return [scores, (scores >= threshold).astype(np.int32)]

    return with_computed_columns(
        repartition_if_small(docs),
        [clean_utf8("text")],
        "score double, predicted int",
        predict,
    )


def _extract_features(
    texts: pa.StringArray, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as sorted COO arrays: row index, feature index and value. Feature 0 is the intercept.

    Each value is sqrt(n-gram count / word count), so a vector's norm does not grow with text length.
    """
    unique_words, word_ids, text_indices = split_words(texts)
    same_text = text_indices[1:] == text_indices[:-1]
    shapes = _word_shapes(unique_words)[word_ids] << np.uint64(1)
    shapes[1:] |= same_text & (word_ids[1:] == word_ids[:-1])

    keys = [np.arange(len(texts)) * n_features]
    for unigrams in (hash_strings(unique_words)[word_ids], mix(shapes)):
        bigrams = mix(unigrams[:-1] * np.uint64(3) + unigrams[1:])[same_text]
        for ngrams, ngram_rows in (
            (unigrams, text_indices),
            (bigrams, text_indices[1:][same_text]),
        ):
            keys.append(
                ngram_rows * n_features
                + 1
                + (ngrams % np.uint64(n_features - 1)).astype(np.int64)
            )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_indices, indices = np.divmod(keys, n_features)
    n_words = np.bincount(text_indices, minlength=len(texts)).clip(min=1)
    return (
        row_indices,
        indices,
        np.where(indices == 0, 1.0, np.sqrt(counts / n_words[row_indices])),
    )


def _word_shapes(words: pa.StringArray) -> np.ndarray:
    """Encode each word's character classes and log-bucketed length as one integer."""
    class_bits = np.full(256, 1 << len(_CHARACTER_CLASSES), np.uint8)
    for class_index, characters in enumerate(_CHARACTER_CLASSES):
        class_bits[list(characters.encode())] = 1 << class_index
    data, offsets = get_utf8_buffers(words)
    class_masks = np.bitwise_or.reduceat(
        np.append(class_bits[data], np.uint8(0)), offsets[:-1]
    )
    return np.log2(np.diff(offsets) + 1).astype(np.uint64) << np.uint64(8) | class_masks


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
