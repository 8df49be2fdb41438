"""Binary softmax classifier over averaged subword embeddings, trained with stochastic gradient descent.

The model follows Joulin et al. 2017, "Bag of Tricks for Efficient Text Classification", with the character
n-grams of Bojanowski et al. 2017. Features are hashed into a fixed-size table, so no vocabulary is needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from cohortvalue.llm.arrays import extend_hashes, owners, iter_text_slices, unpack
from cohortvalue.llm.characters import decode_utf8
from cohortvalue.llm.words import SPACE, WordBuffer

# Added to each bucket's gradient norm to damp updates for features seen only once or twice.
_DAMPING = 0.01


@dataclass(frozen=True)
class SubwordSettings:
    """Feature extraction and training hyperparameters.

    If ``folded`` is set, tokenization ignores case and punctuation; otherwise words are used verbatim. Features are
    each word and its character n-grams of length ``min_chars`` to ``max_chars``, including word boundaries.
    ``word_pairs`` adds word bigrams. ``padding`` is added to the denominator of each average to prevent extreme
    scores for very short texts. ``sparsity`` is a group-lasso penalty that keeps an embedding at zero until its
    accumulated gradient exceeds that many standard errors. Training runs for ``epochs`` epochs, or more if needed to
    reach ``min_steps``, on a sample of at most ``max_rows`` labelled rows and ``max_bytes`` of text.
    """

    folded: bool
    min_chars: int
    max_chars: int
    word_pairs: bool = False
    bucket_bits: int = 20
    dimensions: int = 8
    padding: int = 200
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 30.0
    output_learning_rate: float = 0.3
    sparsity: float = 2.0
    seed: int = 0
    max_rows: int = 20_000
    max_bytes: int = 32 * 2**20


class FeatureBags:
    """Hashed features for a batch of texts, as a sparse text-by-bucket matrix used for mean pooling.

    The matrix is stored as two factors, text-by-word and word-by-bucket, so n-grams are extracted only once per
    distinct word.
    """

    def __init__(self, texts: pa.Array, settings: SubwordSettings) -> None:
        words = (
            WordBuffer.folded(texts)
            if settings.folded
            else WordBuffer.between_blanks(texts)
        )
        vocabulary, self._word_codes = words.vocabulary()
        self._word_texts = owners(words.offsets)
        self._distinct_words = len(vocabulary)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        ngram_word_indices, ngram_hashes = _hash_character_ngrams(
            vocabulary, settings.min_chars, settings.max_chars
        )
        self._feature_words = np.concatenate(
            [np.arange(len(word_hashes)), *ngram_word_indices]
        )

        bigram_starts = np.flatnonzero(
            (self._word_texts[1:] == self._word_texts[:-1]) & settings.word_pairs
        )
        self._pair_texts = self._word_texts[bigram_starts]
        # Hash bigrams as the difference of their word hashes, so all doubled words, even unseen, share one embedding.
        bigram_hashes = (
            word_hashes[self._word_codes[bigram_starts + 1]]
            - word_hashes[self._word_codes[bigram_starts]]
        )
        self.buckets = (
            np.concatenate([word_hashes, *ngram_hashes, bigram_hashes])
            >> np.uint64(64 - settings.bucket_bits)
        ).view(np.int64)

        self._texts = len(texts)
        self._sizes = np.maximum(
            self._sums(np.ones(len(self.buckets))) + settings.padding, 1
        )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return the per-text mean of ``values``, which must be aligned with ``buckets``."""
        return self._sums(values) / self._sizes

    def spread(self, text_grads: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients to the entries of ``buckets``. This is the transpose of ``average``."""
        scaled_grads = text_grads / self._sizes
        word_grads = np.bincount(
            self._word_codes, scaled_grads[self._word_texts], self._distinct_words
        )
        return np.concatenate(
            [word_grads[self._feature_words], scaled_grads[self._pair_texts]]
        )

    def _sums(self, values: np.ndarray) -> np.ndarray:
        word_values, bigram_values = np.split(values, [len(self._feature_words)])
        word_sums = np.bincount(self._feature_words, word_values, self._distinct_words)
        text_sums = np.bincount(
            self._word_texts, word_sums[self._word_codes], self._texts
        )
        return text_sums + np.bincount(self._pair_texts, bigram_values, self._texts)


def _hash_character_ngrams(
    vocabulary: pa.Array, min_chars: int, max_chars: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the word index and hash of every character n-gram, grouped by length. Spaces mark word boundaries."""
    code_points = np.append(
        np.uint32(SPACE), decode_utf8(unpack(vocabulary)[0])
    ).astype(np.uint64)
    space_positions = np.flatnonzero(code_points == SPACE)
    word_indices = owners(space_positions)
    remaining_chars = (
        space_positions[1:][word_indices] - np.arange(len(word_indices)) + 1
    )
    hashes = np.zeros(len(code_points), np.uint64)
    ngram_word_indices, ngram_hashes = [], []
    for length in range(1, max_chars + 1):
        next_chars = code_points[length - 1 :]
        hashes = extend_hashes(hashes[: len(next_chars)], next_chars)
        if length >= min_chars:
            valid_starts = np.flatnonzero(remaining_chars >= length)
            ngram_word_indices.append(word_indices[valid_starts])
            ngram_hashes.append(hashes[valid_starts])
    return ngram_word_indices, ngram_hashes


@dataclass
class SubwordModel:
    """Per-bucket embeddings, plus the weights and bias of the softmax layer applied to a text's mean embedding."""

    settings: SubwordSettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, settings: SubwordSettings
    ) -> SubwordModel:
        """Fit all parameters jointly on texts labelled 0 or 1. If a class is missing, only the class prior is fit."""
        rng = np.random.default_rng(settings.seed)
        class_counts = np.bincount(labels, minlength=2)
        direction = rng.standard_normal(settings.dimensions)
        output = np.outer((-1, 1), direction / np.linalg.norm(direction))
        embeddings = np.zeros(
            (2**settings.bucket_bits, settings.dimensions), np.float32
        )
        model = cls(settings, embeddings, output, np.log(class_counts + 1.0))
        if class_counts.all():
            optimizer = _AdaGradOptimizer(model)
            num_batches = math.ceil(len(labels) / settings.batch_size)
            for _ in range(
                max(settings.epochs, math.ceil(settings.min_steps / num_batches))
            ):
                for batch in np.array_split(rng.permutation(len(labels)), num_batches):
                    optimizer.step(
                        FeatureBags(texts.take(batch), settings), labels[batch]
                    )
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts without words are scored by the bias alone."""
        probs = np.empty(len(texts))
        weights = self.embeddings @ self.contrast
        for rows in iter_text_slices(texts):
            bags = FeatureBags(texts[rows], self.settings)
            probs[rows] = self.softmax(bags.average(weights[bags.buckets]))
        return probs

    def projected(self) -> SubwordModel:
        """Return an equivalent model with one weight per bucket, as averaging commutes with projection on ``contrast``."""
        weights = self.embeddings @ self.contrast
        return SubwordModel(
            self.settings, weights[:, None], np.array([[0.0], [1.0]]), self.bias
        )

    @property
    def contrast(self) -> np.ndarray:
        """Difference between the class weight vectors, the only embedding direction that affects a binary softmax."""
        return (self.output[1] - self.output[0]).astype(np.float32)

    def softmax(self, projected_means: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            0.5 * (projected_means + self.bias[1] - self.bias[0])
        )


class _AdaGradOptimizer:
    """Minibatch gradient descent on cross-entropy loss with AdaGrad step sizes (Duchi et al. 2011).

    Embeddings use the dual-averaging update, in which the penalty produces exact zeros. This prevents a text's
    hundreds of irrelevant n-grams from outweighing the few that predict its label.
    """

    def __init__(self, model: SubwordModel) -> None:
        self.model = model
        self.pull = np.zeros_like(model.embeddings)
        self.squares = np.zeros(len(model.embeddings), np.float32)
        self.output_squares = self.bias_squares = 1e-12

    def step(self, bags: FeatureBags, labels: np.ndarray) -> None:
        model = self.model
        settings = self.model.settings
        contrast = self.model.contrast
        codes, buckets = pd.factorize(bags.buckets)
        vectors = model.embeddings.take(buckets, axis=0)
        errors = labels - model.softmax(bags.average((vectors @ contrast)[codes]))
        bucket_grads = np.bincount(codes, bags.spread(errors), len(buckets)).astype(
            np.float32
        )

        grad_sums = self.pull.take(buckets, axis=0) + np.outer(bucket_grads, contrast)
        squared_grad_sums = self.squares[buckets] + bucket_grads**2 * (
            contrast @ contrast
        )
        grad_norms = np.sqrt(np.einsum("ij,ij->i", grad_sums, grad_sums))
        std_errors = np.sqrt(squared_grad_sums) + _DAMPING
        shrinkage_factors = np.maximum(
            grad_norms - settings.sparsity * std_errors, 0
        ) / (grad_norms + 1e-30)
        model.embeddings[buckets] = (
            grad_sums
            * (settings.learning_rate * shrinkage_factors / std_errors)[:, None]
        )
        self.pull[buckets], self.squares[buckets] = grad_sums, squared_grad_sums

        output_grad = np.outer((-1, 1), bucket_grads @ vectors)
        bias_grad = np.array((-1, 1)) * errors.sum()
        self.output_squares += (output_grad**2).sum()
        self.bias_squares += (bias_grad**2).sum()
        model.output += (
            settings.output_learning_rate * output_grad / math.sqrt(self.output_squares)
        )
        model.bias += (
            settings.output_learning_rate * bias_grad / math.sqrt(self.bias_squares)
        )
