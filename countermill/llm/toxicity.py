"""Score texts for toxicity by running a recurrent network over overlapping sliding windows.

A text's score is the maximum over its windows, so one insult in a long text is not diluted. Labels
are per text, so training backpropagates only through each text's highest-scoring window. The model
is trained on a bounded sample and broadcast; scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    window_hashes,
    window_starts,
)
from countermill.llm.minhash import hash_shingles, compute_signatures
from countermill.llm.recurrent import (
    N_TRIGRAM_BUCKETS,
    PADDING,
    ForwardPass,
    Weights,
    WordInputs,
    init_weights,
    sigmoid,
    window_logits,
)
from countermill.llm.tasks import (
    Columns,
    get_passthrough_columns,
    doc_id,
    filter_texts,
    map_slices,
    sanitize_text,
)
from countermill.llm.words import (
    Words,
    lookup_indices,
    split_lowercase_words,
    utf8_bytes,
)

WINDOW_WORDS, STRIDE_WORDS = 40, 32

_MIN_TEXTS_PER_WORD = 3
_TEXTS_PER_LABEL_AND_STEP = 12
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class TrainingSettings:
    """Training sample limits and model hyperparameters.

    The sample holds at most ``max_texts_per_label`` texts per label, selected by id hash. Texts
    longer than ``max_text_bytes`` are excluded from training but are still scored in full.
    """

    max_texts_per_label: int = 2000
    max_text_bytes: int = 16_000
    n_units: int = 12
    n_steps: int = 200
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model's embedding vocabulary and network weights."""

    vocabulary: pa.Array
    weights: Weights

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and the starting word index of its most toxic window."""
        words = split_lowercase_words(texts)
        windows, starts, offsets = _windows(words, np.arange(len(texts)))
        logits = window_logits(self.weights, _inputs(words, self.vocabulary), windows)
        top_indices = _find_most_toxic_windows(logits, offsets)
        return (
            np.where(words.counts > 0, sigmoid(logits[top_indices].astype(float)), 0),
            starts[top_indices],
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null ids and labels are ignored, and conflicting labels resolve to 1. If the sample contains
    only one class, the model predicts that class with a constant score for all texts with words.
    """
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean_labels, toxic_labels = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(settings.max_texts_per_label)
        for label in (0, 1)
    )
    sample = (
        docs.select(doc_id(), "text")
        .join(F.broadcast(clean_labels.union(toxic_labels)), "doc_id")
        .select("doc_id", sanitize_text(), "toxic")
        .filter(F.octet_length("text") <= settings.max_text_bytes)
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by([("text", "ascending"), ("toxic", "descending")])
    )
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``worst_word`` for each row of ``docs``.

    ``worst_word`` is the starting word index of the most toxic window (the first on ties). The
    score depends only on the text, and is 0 if the text is null, empty or has no words. Null ids
    and duplicate rows are scored normally. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        scores, top_window_starts = broadcast_model.value.score(batch["text"])
        return {
            **get_passthrough_columns(batch),
            "score": scores,
            "worst_word": top_window_starts,
        }

    texts = docs.select(doc_id(), sanitize_text())
    return map_slices(texts, score_batch, "doc_id long, score double, worst_word long")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(
        docs, lambda texts: broadcast_model.value.score(texts)[0] < threshold
    )


def fit(
    texts: pa.Array, labels: np.ndarray, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train on in-memory texts using class-balanced mini-batches."""
    rng = np.random.default_rng(settings.seed)
    words = split_lowercase_words(texts)
    deduped_rows = _deduplicate_texts(words)
    clean_rows, toxic_rows = (
        deduped_rows[labels[deduped_rows] == label] for label in (0, 1)
    )
    if len(clean_rows) == 0 or len(toxic_rows) == 0:
        weights = init_weights(np.zeros(1), settings.n_units, rng)
        weights["output_bias"] += np.log(
            (len(toxic_rows) + 0.5) / (len(clean_rows) + 1)
        )
        return ToxicityModel(pa.array([], pa.string()), weights)

    vocabulary, priors = _compute_word_priors(words, clean_rows, toxic_rows)
    weights = init_weights(np.append(0, priors), settings.n_units, rng)
    inputs = _inputs(words, vocabulary)
    optimiser = _Optimiser(weights)
    targets = np.repeat(np.float32([0, 1]), _TEXTS_PER_LABEL_AND_STEP)
    for step in range(settings.n_steps):
        sampled_rows = [
            rng.choice(rows, _TEXTS_PER_LABEL_AND_STEP)
            for rows in (clean_rows, toxic_rows)
        ]
        windows, _, offsets = _windows(words, np.concatenate(sampled_rows))
        top_indices = _find_most_toxic_windows(
            window_logits(weights, *inputs.used_by(windows)), offsets
        )
        forward = ForwardPass(weights, *inputs.used_by(windows[:, top_indices]))
        d_logits = (sigmoid(forward.logits) - targets) / len(targets)
        optimiser.step(forward.gradients(d_logits), pace=1 - step / settings.n_steps)
    return ToxicityModel(vocabulary, weights)


class _Optimiser:
    """Uses Adam for the layers and plain SGD for embeddings, to keep rare-word updates small."""

    def __init__(self, weights: Weights):
        self._weights, self._n_steps = weights, 0
        self._moments = {
            name: (0, 0) for name in weights.keys() - {"words", "trigrams"}
        }

    def step(self, gradients: Weights, pace: float) -> None:
        self._n_steps += 1
        for name, gradient in gradients.items():
            if name not in self._moments:
                self._weights[name] -= (
                    pace * _EMBEDDING_LEARNING_RATE * gradient.clip(-0.1, 0.1)
                )
                continue
            mean, mean_sq = self._moments[name]
            mean = 0.9 * mean + 0.1 * gradient
            mean_sq = 0.99 * mean_sq + 0.01 * gradient**2
            self._moments[name] = mean, mean_sq
            rms = np.sqrt(mean_sq / (1 - 0.99**self._n_steps)) + 1e-8
            self._weights[name] -= (
                pace * _LEARNING_RATE * mean / (1 - 0.9**self._n_steps) / rms
            )


def _inputs(words: Words, vocabulary: pa.Array) -> WordInputs:
    """Build the model inputs. Out-of-vocabulary words map to embedding row 0."""
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise("<", words.vocabulary, ">", "")
    )
    trigrams = window_hashes(data, 3)[window_starts(offsets, 3)] % np.uint64(
        N_TRIGRAM_BUCKETS
    )
    return WordInputs(
        lookup_indices(words.vocabulary, vocabulary) + 1,
        trigrams.view(np.int64),
        lengths_to_offsets(np.diff(offsets) - 2),
    )


def _windows(
    words: Words, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sliding windows for ``rows``, their starting word indices and per-text offsets.

    The last window is aligned to the end of its text. A short text gets a single padded window.
    """
    max_starts = np.maximum(words.counts[rows] - WINDOW_WORDS, 0)
    offsets = lengths_to_offsets(1 - (-max_starts // STRIDE_WORDS))
    text_indices = offsets_to_row_indices(offsets)
    starts = np.minimum(
        (np.arange(len(text_indices)) - offsets[text_indices]) * STRIDE_WORDS,
        max_starts[text_indices],
    )
    positions = (
        words.offsets[rows[text_indices]] + starts + np.arange(WINDOW_WORDS)[:, None]
    )
    in_bounds = positions < words.offsets[rows[text_indices] + 1]
    windows = np.full(positions.shape, PADDING)
    windows[in_bounds] = words.ids[positions[in_bounds]]
    return windows, starts, offsets


def _find_most_toxic_windows(logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.lexsort((-logits, offsets_to_row_indices(offsets)))[offsets[:-1]]


def _deduplicate_texts(words: Words) -> np.ndarray:
    """Return the indices of texts that contain words and are not near-duplicates.

    A near-duplicate shares at least half of its MinHash values with earlier texts. Without this
    step, every rare word in a heavily duplicated text would appear predictive of its label.
    """
    signatures = compute_signatures(*hash_shingles(words, 5), n_values=16)
    n_unseen_hashes = np.zeros(len(signatures), int)
    for hashes in signatures.T:
        n_unseen_hashes[np.unique(hashes, return_index=True)[1]] += 1
    return np.flatnonzero(
        (2 * n_unseen_hashes > signatures.shape[1]) & (words.counts > 0)
    )


def _compute_word_priors(
    words: Words, clean_rows: np.ndarray, toxic_rows: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and a prior used to initialize each word's embedding.

    The prior is the word's log-likelihood ratio of toxic to clean texts. It is 0 unless it is
    positive and significant under a likelihood-ratio test corrected for vocabulary size. This saves
    the network from having to find the few discriminative words among hundreds in each text.
    """
    doc_word_pairs = (
        pa.array(offsets_to_row_indices(words.offsets) << 32 | words.ids)
        .unique()
        .to_numpy()
    )
    clean_doc_freq, toxic_doc_freq = (
        np.bincount(
            doc_word_pairs[np.isin(doc_word_pairs >> 32, rows)] & 0xFFFFFFFF,
            minlength=len(words.vocabulary),
        )
        for rows in (clean_rows, toxic_rows)
    )
    toxic_fraction = toxic_doc_freq.sum() / (
        toxic_doc_freq.sum() + clean_doc_freq.sum()
    )
    vocab_ids = np.flatnonzero(clean_doc_freq + toxic_doc_freq >= _MIN_TEXTS_PER_WORD)
    observed = np.stack([clean_doc_freq[vocab_ids], toxic_doc_freq[vocab_ids]])
    expected = np.outer([1 - toxic_fraction, toxic_fraction], observed.sum(axis=0))
    test_statistic = (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    log_ratios = np.log(
        (observed[1] / toxic_fraction + 1) / (observed[0] / (1 - toxic_fraction) + 1)
    )
    is_discriminative = (test_statistic > np.log(len(vocab_ids) + 1)) & (log_ratios > 0)
    return words.vocabulary.take(vocab_ids), np.where(is_discriminative, log_ratios, 0)
