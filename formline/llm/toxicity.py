"""Lexicon-based toxicity scoring: match terms and their misspellings, then weight each match by its context.

A match is down-weighted inside quotation marks or near a reporting verb, and up-weighted when it addresses
the reader. The lexicon, the allowlist of harmless near-matches, and the logistic calibration that maps
evidence to a probability are all learned from labelled documents.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log, when, xxhash64

from formline.llm.arrays import (
    offsets_to_row_indices,
    find_run_offsets,
    to_struct_array,
)
from formline.llm.lexicon import MAX_TERM_LETTERS, STEM_WILDCARD, Lexicon
from formline.llm.runtime import (
    select_id_and_text,
    map_batches,
    map_column,
    stored,
    iter_text_chunks,
    text_or_empty,
)
from formline.llm.words import LetterWords, is_letter, lower_code_points
from formline.sources.scratch import scratch_scope

THRESHOLD = 0.3
MAX_EXAMPLES = 200_000
MAX_TERMS = 20_000

# Cue words for reported speech or word mentions, and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = (
    "said says called wrote quoted reported shouted word term slur insult "
    "sagte nannte schrieb zitiert wort begriff dit traité écrit cité mot terme dijo llamó escribió palabra término"
).split()
ADDRESSING_WORDS = "you your yours yourself bist dich dir dein deine toi vous votre tú eres usted".split()
# Maps leetspeak characters to the letters they represent.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
QUOTATION_MARKS = "\"'«»‘’‚“”„‹›"

_EDIT_DISCOUNT = 0.75
_STEM_LENGTHS = 4, 5, 6
# Minimum log-likelihood ratio against the base rate for a word or stem to be a lexicon candidate.
_MIN_STRENGTH = 5.5
# Calibration used when there are no labels: the intercept, then the weights for total evidence and evidence density.
_PRIOR_COEFFICIENTS = (-4.0, 2.0, 2.0)
_COUNTING_CHUNK_BYTES = 3 << 20
_ASSESSMENT_SCHEMA = "score double, evidence double, n_words bigint, n_hits bigint, n_misspelt bigint, n_quoted bigint"


@dataclass(frozen=True)
class ContextConfig:
    """Search windows for cue words and quotation marks, in words on each side of a match, and their multipliers."""

    cue_window: int = 5
    quote_window: int = 20
    quoted: float = 0.2
    reported: float = 0.4
    addressed: float = 2.0


def _code_points(characters: Iterable[str]) -> list[int]:
    return [ord(character) for character in characters]


def _normalize_and_tokenize(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, LetterWords]:
    """Return a chunk's code points, text offsets and words, decoding leetspeak characters that precede a letter."""
    codes, text_offsets = lower_code_points(texts)
    leet_positions = np.flatnonzero(
        np.isin(codes, _code_points(LEETSPEAK_MAP), kind="sort")
    )
    leet_positions = leet_positions[is_letter(codes[leet_positions + 1])]
    normalized = codes.copy()
    for symbol, letter in LEETSPEAK_MAP.items():
        normalized[leet_positions[codes[leet_positions] == ord(symbol)]] = ord(letter)
    return normalized, text_offsets, LetterWords.of(normalized, text_offsets)


def _in_quotes(
    codes: np.ndarray,
    positions: np.ndarray,
    window_starts: np.ndarray,
    window_ends: np.ndarray,
) -> np.ndarray:
    """Check whether the nearest quotation marks around each position, within its window, open and close a quote."""
    quotes = np.flatnonzero(np.isin(codes, _code_points(QUOTATION_MARKS), kind="sort"))
    letter_before = is_letter(codes[quotes - 1])
    letter_after = is_letter(codes[quotes + 1])
    not_apostrophe = ~(letter_before & letter_after)
    quotes = np.concatenate([[-1], quotes[not_apostrophe], [len(codes)]])
    is_opening = np.concatenate([[False], letter_after[not_apostrophe], [True]])
    next_idx = np.searchsorted(quotes, positions)
    return (
        is_opening[next_idx - 1]
        & (quotes[next_idx - 1] >= window_starts)
        & ~is_opening[next_idx]
        & (quotes[next_idx] < window_ends)
    )


def _is_in(vocabulary: pa.Array, words: Iterable[str]) -> np.ndarray:
    return pc.is_in(vocabulary, pa.array(words, pa.string())).to_numpy(
        zero_copy_only=False
    )


def _build_calibration_features(
    evidence: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    per_hundred_words = 100 * evidence / (n_words + 20)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(per_hundred_words)]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based toxicity scorer. Words in ``harmless`` are excluded from fuzzy matching."""

    lexicon: Lexicon
    harmless: tuple[str, ...] = ()
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS
    context: ContextConfig = ContextConfig()

    def _word_weights(
        self, words: LetterWords, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's highest match weight and whether it has an exact match."""
        matches = self.lexicon.matches(words.letters, words.letter_bounds)
        word_ids, term_ids, edits = matches[
            :, (matches[2] == 0) | ~_is_in(vocabulary, self.harmless)[matches[0]]
        ]
        weights = np.zeros(len(vocabulary))
        is_exact = np.zeros(len(vocabulary), bool)
        np.maximum.at(
            weights, word_ids, self.lexicon.weights[term_ids] * _EDIT_DISCOUNT**edits
        )
        is_exact[word_ids[edits == 0]] = True
        return weights, is_exact

    def assess_chunk(self, texts: pa.Array) -> pa.Array:
        codes, text_offsets, words = _normalize_and_tokenize(texts)
        vocabulary = words.spellings()
        context = self.context
        weights, is_exact = self._word_weights(words, vocabulary)
        hits = np.flatnonzero((weights > 0)[words.word])
        text_idx = np.searchsorted(words.bounds, hits, side="right") - 1
        first_word = words.bounds[text_idx]
        end_word = words.bounds[text_idx + 1]

        def has_nearby_cue(cues: list[str]) -> np.ndarray:
            cue_positions = np.flatnonzero(_is_in(vocabulary, cues)[words.word])
            low = np.maximum(hits - context.cue_window, first_word)
            high = np.minimum(hits + context.cue_window + 1, end_word)
            return np.searchsorted(cue_positions, high) > np.searchsorted(
                cue_positions, low
            )

        left = hits - context.quote_window - 1
        right = hits + context.quote_window + 1
        window_starts = np.where(
            left < first_word,
            text_offsets[text_idx],
            words.starts.take(left, mode="clip"),
        )
        window_ends = np.where(
            right >= end_word,
            text_offsets[text_idx + 1],
            words.starts.take(right, mode="clip"),
        )
        quoted = _in_quotes(codes, words.starts[hits], window_starts, window_ends)
        reported = has_nearby_cue(REPORTING_WORDS)
        addressed = has_nearby_cue(ADDRESSING_WORDS) & ~quoted
        multipliers = (
            context.quoted**quoted
            * context.reported**reported
            * context.addressed**addressed
        )

        sum_per_text = partial(np.bincount, minlength=len(texts))
        evidence = sum_per_text(
            text_idx, weights[words.word[hits]] * multipliers
        ).astype(float)
        n_words = np.diff(words.bounds)
        return to_struct_array(
            score=_sigmoid(
                (_build_calibration_features(evidence, n_words) * self.curve).sum(
                    axis=1
                )
            ),
            evidence=evidence,
            n_words=n_words,
            n_hits=sum_per_text(text_idx),
            n_misspelt=sum_per_text(text_idx[~is_exact[words.word[hits]]]),
            n_quoted=sum_per_text(text_idx[quoted]),
        )

    def assess(self, text: Column | str) -> Column:
        """Return a struct column with the ``score`` (0 to 1), its weighted ``evidence``, and word and match counts."""
        return map_column(text_or_empty(text), self.assess_chunk, _ASSESSMENT_SCHEMA)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk document frequencies of each word and stem in toxic and clean examples."""
    for chunk in iter_text_chunks(batches, _COUNTING_CHUNK_BYTES):
        words = _normalize_and_tokenize(chunk["text"])[2]
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        vocabulary, text_idx = words.spellings(), offsets_to_row_indices(words.bounds)
        stems = (
            pc.utf8_slice_codeunits(vocabulary, 0, length) for length in _STEM_LENGTHS
        )
        for length, terms in zip((0, *_STEM_LENGTHS), (vocabulary, *stems)):
            encoded = terms.dictionary_encode()
            pair_keys = np.sort(
                encoded.indices.to_numpy()[words.word].astype(np.int64) * len(chunk)
                + text_idx
            )
            term_ids, example_idx = np.divmod(
                pair_keys[find_run_offsets(pair_keys)[:-1]], len(chunk)
            )
            counts = np.bincount(
                2 * term_ids + is_toxic[example_idx],
                minlength=2 * len(encoded.dictionary),
            )
            patterns = pc.binary_join_element_wise(
                encoded.dictionary, STEM_WILDCARD if length else "", ""
            )
            term_lengths = pc.utf8_length(encoded.dictionary).to_numpy()
            batch = pa.record_batch(
                {"term": patterns, "toxic": counts[1::2], "clean": counts[::2]}
            )
            yield batch.filter(
                (term_lengths >= length) & (term_lengths <= MAX_TERM_LETTERS)
            )


def _select_candidate_terms(
    counts_df: DataFrame, toxic_rate: float, max_terms: int
) -> list:
    """Return terms significantly overrepresented in toxic examples, with their log-likelihood ratio as ``strength``.

    A stem is dropped when a single longer term already accounts for nearly all its toxic examples.
    """
    toxic, clean = col("toxic"), col("clean")

    def class_log_likelihood_ratio(count: Column, base_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (toxic + clean) / base_rate)
        ).otherwise(0.0)

    scored_df = counts_df.withColumn(
        "strength",
        class_log_likelihood_ratio(toxic, toxic_rate)
        + class_log_likelihood_ratio(clean, 1 - toxic_rate),
    )
    significant_df = scored_df.filter(
        (col("strength") >= _MIN_STRENGTH)
        & (toxic / (toxic + clean) >= (1 + toxic_rate) / 2)
    )
    candidate_rows = (
        significant_df.orderBy(desc("strength"), "term").limit(max_terms).collect()
    )
    max_toxic_by_stem = Counter()
    for row in candidate_rows:
        for length in _STEM_LENGTHS:
            if (stem := row.term[:length] + STEM_WILDCARD) != row.term:
                max_toxic_by_stem[stem] = max(max_toxic_by_stem[stem], row.toxic)
    return [
        row for row in candidate_rows if max_toxic_by_stem[row.term] < 0.9 * row.toxic
    ]


def _vote_for_terms(
    batches: Iterable[pa.RecordBatch], candidates: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Yield term ids for each toxic example's two strongest words, and any with at least half the top strength.

    This filters out ordinary words that look toxic only because a toxic document has many duplicates.
    """
    for chunk in iter_text_chunks(batches):
        words = _normalize_and_tokenize(chunk["text"])[2]
        word_ids, term_ids, _ = candidates.matches(
            words.letters, words.letter_bounds, max_edits=0
        )
        strengths = np.zeros(len(words.letter_bounds))
        is_selected = np.zeros(len(words.letter_bounds), bool)
        np.maximum.at(strengths, word_ids, candidates.weights[term_ids])
        for start, end in pairwise(words.bounds):
            doc_words = words.word[start:end]
            if len(doc_words := np.unique(doc_words[strengths[doc_words] > 0])):
                top_two = np.sort(strengths[doc_words])[-2:]
                is_selected[
                    doc_words[strengths[doc_words] >= min(top_two[0], top_two[-1] / 2)]
                ] = True
        yield pa.record_batch({"term": np.unique(term_ids[is_selected[word_ids]])})


def _find_harmless_words(
    counts_df: DataFrame, lexicon: Lexicon, max_terms: int
) -> tuple[str, ...]:
    """Return the most frequent words that fuzzy-match the lexicon but occur mostly in clean examples."""
    clean_words_df = counts_df.filter(
        ~col("term").endswith(STEM_WILDCARD) & (col("clean") > col("toxic"))
    )
    fuzzy_matches_df = clean_words_df.filter(
        ToxicityModel(lexicon).assess("term")["n_misspelt"] > 0
    )
    return tuple(
        row.term
        for row in fuzzy_matches_df.orderBy(desc("clean"), "term")
        .limit(max_terms)
        .collect()
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularised towards the prior coefficients."""
    coefs = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(200):
        scores = _sigmoid(features @ coefs)
        hessian = features.T @ (features * (scores * (1 - scores))[:, None]) + np.eye(
            len(coefs)
        )
        step = np.linalg.solve(
            hessian, features.T @ (scores - labels) + coefs - _PRIOR_COEFFICIENTS
        )
        coefs -= step / max(1.0, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return tuple(coefs.round(8).tolist())


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    context: ContextConfig = ContextConfig(),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on documents with a 0/1 ``toxic`` value in ``labels``. ``known_terms`` are always included.

    At most ``max_examples`` labels are used, sampled by a hash of their id, and the model holds at most
    ``max_terms`` learned terms and as many harmless words. Null labels and ids are ignored, and an id with
    conflicting labels counts as toxic. If either class has no examples, the model contains only the known terms.
    """
    known_weights = dict.fromkeys((term.lower() for term in known_terms), 1.0)
    labels_df = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples_df = stored(
        select_id_and_text(docs)
        .join(broadcast(labels_df), "doc_id")
        .select("text", "toxic")
    )
    class_counts = dict(examples_df.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel(Lexicon(known_weights), context=context)

    counts_df = map_batches(
        examples_df, _count_terms, "term string, toxic bigint, clean bigint"
    ).groupBy("term")
    counts_df = stored(
        counts_df.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    candidate_rows = _select_candidate_terms(
        counts_df, class_counts[True] / sum(class_counts.values()), max_terms
    )
    candidates = Lexicon({row.term: row.strength for row in candidate_rows})
    votes_df = map_batches(
        examples_df.filter("toxic"),
        partial(_vote_for_terms, candidates=candidates),
        "term bigint",
    )
    selected_terms = {
        candidates.terms[row.term] for row in votes_df.distinct().collect()
    }
    lexicon = Lexicon(
        {
            row.term: row.toxic / (row.toxic + row.clean + 1)
            for row in candidate_rows
            if row.term in selected_terms
        }
        | known_weights
    )

    model = ToxicityModel(
        lexicon, _find_harmless_words(counts_df, lexicon, max_terms), context=context
    )
    assessed_df = examples_df.select(
        "toxic", xxhash64("text").alias("draw"), model.assess("text").alias("found")
    )
    sample = (
        assessed_df.orderBy("draw")
        .limit(max_examples)
        .select("toxic", "found.evidence", "found.n_words")
        .toArrow()
    )
    is_toxic, evidence, n_words = (column.to_numpy() for column in sample.columns)
    return replace(
        model,
        curve=_fit_logistic_regression(
            _build_calibration_features(evidence, n_words), is_toxic
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, the ``ToxicityModel.assess`` fields, and ``predicted`` (1 if score >= ``threshold``) per row.

    A score depends only on the row's full text. Null or empty text scores the same as text with no
    matches. Duplicate rows and null ids are scored normally, and empty input produces no rows.
    """
    assessed_df = (
        select_id_and_text(docs)
        .select("doc_id", model.assess("text").alias("found"))
        .select("doc_id", "found.*")
    )
    return assessed_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Does not shuffle."""
    return docs.filter(model.assess("text")["score"] < threshold)
