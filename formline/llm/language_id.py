"""Language identification using a linear softmax classifier over mean-pooled hashed subword embeddings.

The model is trained with stochastic gradient descent on a bounded sample. Held-out documents are then used to
calibrate its confidence, which must grow with text length, and to choose the rejection threshold.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)

from formline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    factorize,
    matrix_to_list_array,
    offsets_to_row_indices,
    row_sums,
    to_struct_array,
    take_rows,
)
from formline.llm.runtime import (
    chunk_slices,
    select_id_and_text,
    literal_map,
    map_column,
    stored,
    text_or_empty,
)
from formline.llm.words import LetterWords, is_letter, lower_code_points
from formline.sources.scratch import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_MAX_SUBWORD_LENGTH = 4
# Treat the language as unknown if less than this fraction of a text's subwords was seen in training.
_MIN_KNOWN_FRACTION = 0.5
# Hold out one in this many sampled texts for calibration.
_CALIBRATION_FOLDS = 4
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample has at most ``max_documents`` rows, split evenly across languages.

    Each training document yields one passage per ``passage_lengths`` entry (in characters), at a pseudorandom offset.
    The threshold is the lowest score, at least ``least_threshold``, at which accepted predictions reach ``precision``.
    """

    max_documents: int = 12_000
    passage_lengths: tuple[int, ...] = (20, 40, 120, 400)
    bucket_bits: int = 18
    dimensions: int = 16
    steps: int = 2000
    batch_size: int = 32
    learning_rate: float = 1.0
    precision: float = 0.99
    least_threshold: float = 0.5
    seed: int = 1


def _hash_subwords(
    words: LetterWords, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets and offsets for the character 2- to 4-grams of each distinct word, padded with boundary markers."""
    lengths = np.diff(words.letter_bounds) + 2
    padded = np.insert(
        words.letters, np.repeat(words.letter_bounds, 2)[1:-1], ord(" ")
    ).astype(np.uint64)
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(padded))
    ngram_sizes = np.arange(2, _MAX_SUBWORD_LENGTH + 1)
    buckets = np.empty((len(padded), len(ngram_sizes)), np.int32)
    hashes = padded * GOLDEN_GAMMA
    for column, size in enumerate(ngram_sizes):
        hashes = ((hashes ^ hashes >> 29) + np.roll(padded, 1 - size)) * GOLDEN_GAMMA
        buckets[:, column] = hashes >> 64 - bucket_bits
    return buckets[remaining_chars[:, None] >= ngram_sizes], lengths_to_offsets(
        np.maximum(lengths[:, None] - ngram_sizes + 1, 0).sum(axis=1)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _calibrated_softmax(
    logits: np.ndarray,
    n_subwords: np.ndarray,
    logit_scale: float,
    length_exponent: float,
) -> np.ndarray:
    return _softmax(
        logits * (logit_scale * (n_subwords / 100) ** length_exponent)[:, None]
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier whose logits are scaled by ``sharpness`` and by text length to the power ``growth``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = 0.5

    def _measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, subword count (0 if it has no letters) and fraction of subwords seen in training."""
        words = LetterWords.of(*lower_code_points(texts))
        buckets, offsets = _hash_subwords(words, len(self.embeddings).bit_length() - 1)
        unique_buckets, bucket_indices = factorize(buckets)
        vectors = self.embeddings[unique_buckets]

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return row_sums(word_values.astype(float)[words.word], words.bounds)

        n_subwords = sum_per_text(np.diff(offsets))
        columns = *np.ascontiguousarray(vectors.T), vectors.any(axis=1).astype(
            np.float32
        )
        *hidden, known_fraction = (
            sum_per_text(row_sums(column[bucket_indices], offsets))
            / np.maximum(n_subwords, 1)
            for column in columns
        )
        n_letters = sum_per_text(
            row_sums(is_letter(words.letters).astype(np.int32), words.letter_bounds)
        )
        logits = sum(
            values[:, None] * weights for values, weights in zip(hidden, self.output)
        )
        return logits, n_subwords * (n_letters > 0), known_fraction

    def _logits_chunk(self, texts: pa.Array) -> pa.Array:
        logits, n_subwords, _ = self._measure(texts)
        return to_struct_array(
            logits=matrix_to_list_array(logits), n_subwords=n_subwords
        )

    def logits(self, text: Column | str) -> Column:
        """Return a struct of the uncalibrated ``logits``, in ``languages`` order, and ``n_subwords``."""
        return map_column(
            text_or_empty(text),
            self._logits_chunk,
            "logits array<double>, n_subwords double",
        )

    def identify_chunk(self, texts: pa.Array) -> pa.Array:
        logits, n_subwords, known_fraction = self._measure(texts)
        probs = _calibrated_softmax(logits, n_subwords, self.sharpness, self.growth)
        predictions = np.where(
            n_subwords > 0,
            np.array(self.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(
            (n_subwords > 0) & (known_fraction > 0), probs.max(axis=1), 0.0
        )
        rejected = (scores < self.threshold) | (known_fraction < _MIN_KNOWN_FRACTION)
        return to_struct_array(
            lang_pred=pa.array(predictions, pa.string()),
            score=scores,
            rejected=rejected,
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely language ``lang_pred``, its calibrated ``score`` and a ``rejected`` flag."""
        return map_column(text_or_empty(text), self.identify_chunk, _PREDICTION_SCHEMA)


def _train_sgd(
    passages: pa.Array, labels: np.ndarray, n_classes: int, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and output weights with mini-batch SGD on cross-entropy, decaying the learning rate to zero."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << training.bucket_bits, training.dimensions), np.float32)
    output_weights = rng.normal(0, 0.5, (training.dimensions, n_classes)).astype(
        np.float32
    )
    features, lengths = [], []
    for chunk_slice in chunk_slices(passages, 1 << 19):
        words = LetterWords.of(*lower_code_points(passages[chunk_slice]))
        buckets, word_offsets = take_rows(
            *_hash_subwords(words, training.bucket_bits), words.word
        )
        features.append(buckets)
        lengths.append(np.diff(word_offsets[words.bounds]))
    features = np.concatenate(features)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    # A nonzero embedding marks a subword as known. Initialize with epsilon, since gradients are zero with only one language.
    embeddings[features, 0] = np.finfo(np.float32).eps

    for learning_rate in np.linspace(
        training.learning_rate, 0, training.steps, endpoint=False
    ).tolist():
        batch = rng.integers(len(labels), size=training.batch_size)
        buckets, batch_offsets = take_rows(features, offsets, batch)
        unique_buckets, bucket_indices = factorize(buckets)
        counts = np.bincount(
            offsets_to_row_indices(batch_offsets) * len(unique_buckets)
            + bucket_indices,
            minlength=len(batch) * len(unique_buckets),
        )
        frequencies = counts.reshape(len(batch), len(unique_buckets)).astype(np.float32)
        frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
        hidden = frequencies @ embeddings[unique_buckets]
        errors = _softmax(hidden @ output_weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        embeddings[unique_buckets] -= (
            learning_rate * frequencies.T @ (errors @ output_weights.T)
        )
        output_weights -= learning_rate * hidden.T @ errors / len(batch)
    return embeddings, output_weights


def _calibrate(
    model: LanguageIdentifier, holdout: DataFrame, training: TrainingConfig
) -> LanguageIdentifier:
    """Choose the logit scaling that maximizes likelihood on full held-out texts, then the rejection threshold."""
    scored = holdout.select("draw", "lang", model.logits("text").alias("found"))
    rows = [row for row in sorted(scored.collect()) if row.found.n_subwords]
    if not rows:
        return model
    logits, n_subwords = (
        np.array(values) for values in zip(*(row.found for row in rows))
    )
    one_hot_labels = np.array([row.lang for row in rows])[:, None] == np.array(
        model.languages
    )
    # Smooth the labels as in Platt scaling to avoid overconfidence on a small sample with no errors.
    targets = (one_hot_labels * len(rows) + 1 / len(model.languages)) / (len(rows) + 1)
    param_grid = product(
        np.geomspace(0.1, 10, 21).tolist(), np.linspace(0, 0.5, 6).tolist()
    )
    best_params = max(
        param_grid,
        key=lambda params: (
            targets * np.log(_calibrated_softmax(logits, n_subwords, *params) + 1e-300)
        ).sum(),
    )

    probs = _calibrated_softmax(logits, n_subwords, *best_params)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    scores = probs.max(axis=1)[order]
    is_correct = one_hot_labels[order, probs.argmax(axis=1)[order]]
    n_accepted = np.arange(1, len(rows) + 1)
    # Allow one standard deviation of slack so that one wrong label in a small sample does not get most texts rejected.
    allowed_errors = n_accepted * (1 - training.precision)
    cutoff_index = np.flatnonzero(
        np.cumsum(~is_correct) <= np.ceil(allowed_errors + np.sqrt(allowed_errors))
    ).max(initial=0)
    threshold = 0.0 if cutoff_index == len(rows) - 1 else float(scores[cutoff_index])
    threshold = min(max(threshold, training.least_threshold), training.precision)
    return replace(
        model, sharpness=best_params[0], growth=best_params[1], threshold=threshold
    )


def _stratified_sample(labelled: DataFrame, max_documents: int) -> DataFrame:
    """Sample by hash at most ``max_documents`` rows that contain a letter, targeting an equal count per language."""
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values.")
    fractions = {
        lang: max_documents / len(lang_counts) / count for lang, count in lang_counts
    }
    fraction = literal_map(fractions, "map<string, double>")[col("lang")]
    hashed = labelled.withColumn("draw", xxhash64("doc_id", "text"))
    sampled = hashed.filter(
        (col("draw") / 2.0**64 + 0.5 < fraction) & col("text").rlike(r"\p{L}")
    )
    sampled = stored(sampled.groupBy("draw", "text").agg(F.min("lang").alias("lang")))
    selected_hashes = (
        sampled.select("draw").orderBy(xxhash64("draw")).limit(max_documents)
    )
    return sampled.join(broadcast(selected_hashes), "draw", "semi")


@scratch_scope()
def fit_language_identifier(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train a classifier to predict ``lang`` from a bounded sample of the texts; see ``TrainingConfig``.

    Rows with a null language or no letters are ignored, and duplicate rows count once. With no training examples,
    the model always predicts ``UNDETERMINED``. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    labelled = select_id_and_text(docs, lang=col("lang").cast("string")).filter(
        col("lang").isNotNull()
    )
    sample = _stratified_sample(labelled, training.max_documents)
    # Duplicate texts stay in the same split, and each language's lowest-hash document is always used for training.
    min_hash_by_lang = dict(sample.groupBy("lang").agg(F.min("draw")).collect())
    if not min_hash_by_lang:
        return LanguageIdentifier(
            (UNDETERMINED,), np.zeros((2, 1), np.float32), np.zeros((1, 1), np.float32)
        )
    is_holdout = (pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0) & ~col(
        "draw"
    ).isin(*min_hash_by_lang.values())

    def sample_passage(length: int) -> Column:
        n_starts = greatest(F.length("text") - length + 1, lit(1))
        return substring(
            "text",
            (1 + pmod(xxhash64("draw", lit(length)), n_starts)).cast("int"),
            length,
        )

    passages = explode(array(*map(sample_passage, training.passage_lengths))).alias(
        "passage"
    )
    examples = sample.filter(~is_holdout).select("lang", passages).toArrow()
    examples = examples.sort_by([("passage", "ascending"), ("lang", "ascending")])
    languages = tuple(sorted(min_hash_by_lang))
    labels = np.array([languages.index(lang) for lang in examples["lang"].to_pylist()])
    weights = _train_sgd(
        examples["passage"].combine_chunks(), labels, len(languages), training
    )
    model = LanguageIdentifier(languages, *weights, threshold=training.least_threshold)
    return _calibrate(model, sample.filter(is_holdout), training)


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for each row, based only on its full text.

    Text that is null or has no letters is rejected as ``UNDETERMINED`` with score 0. Text with a score below
    the threshold or mostly unseen subwords is also rejected, but keeps its most likely language. Ties are
    broken alphabetically. Duplicate rows and null ids get no special handling.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", model.identify("text").alias("found"))
        .select("doc_id", "found.*")
    )


def drop_unidentified(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Drop the rows that the model rejects, preserving all columns. Does not shuffle."""
    return docs.filter(~model.identify("text")["rejected"])
