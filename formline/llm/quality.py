"""Quality filters that compare a document with the reference distributions for its language.

Each text is described by two histograms: one over character classes, one over the language's most common words.
Tables, all-caps text, symbol runs and keyword lists have a large Jensen-Shannon distance from the reference
histograms. Only built-in Spark functions are used, and evaluating a document needs no shuffle.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from formline.llm.runtime import select_id_and_text, stored

COMMON_WORDS = 16
MAX_LANGUAGES = 1000

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_POSITION_MASK = 2**30 - 1
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# The classes after a-z and the space: other lowercase or caseless letters, uppercase letters, digits, other
# whitespace and sentence punctuation. A final catch-all class counts the remaining characters.
_RARE_CHAR_CLASSES = (
    r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"[\s\p{Z}]",
    r"[.,;:'\x22()\-\p{Pi}\p{Pf}]",
)
_NUM_CHAR_CLASSES = len(_RARE_CHAR_CLASSES) + 3
_REFERENCE_SCHEMA = "lang: string, class_shares: array<double>, words: array<string>, word_shares: array<double>"


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language. The last entry of ``word_shares`` covers all words not in ``words``."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Each distance check requires a minimum text length and allows for noise in short texts.

    ``chance`` times the divergence expected from sampling noise alone is added to each squared threshold.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.22
    max_word_distance: float = 0.28
    min_characters_to_judge: int = 200
    min_words_to_judge: int = 50
    chance: float = 1.5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _append_remainder(counts: Column, total: Column) -> Column:
    return _let(
        counts,
        lambda bin_counts: array_append(
            bin_counts.cast("array<double>"), total - _array_sum(bin_counts)
        ),
    )


def count_char_classes(text: Column) -> Column:
    """Count characters by class. The two common classes are stripped first, leaving less text for the other regexes."""

    def build_histogram(remaining: Column) -> Column:
        space_count = octet_length(text) - octet_length(replace(text, lit(" ")))
        common_count = octet_length(text) - octet_length(remaining)
        rare_counts = array(
            *(regexp_count(remaining, lit(pattern)) for pattern in _RARE_CHAR_CLASSES)
        )
        counts = _let(
            space_count,
            lambda n_spaces: concat(
                array(common_count - n_spaces, n_spaces), rare_counts
            ),
        )
        return _append_remainder(counts, common_count + length(remaining))

    return _let(regexp_replace(text, "[a-z ]+", ""), build_histogram)


def _words(text: Column) -> Column:
    # Splitting on a single literal character avoids the regex engine.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def jensen_shannon_distance(counts: Column, reference_probs: Column) -> Column:
    """Return the distance (0 to 1) between a histogram and a reference distribution, or null for an empty histogram."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    def to_probs(histogram: Column) -> Column:
        return _let(
            _array_sum(histogram),
            lambda total: transform(histogram, lambda count: try_divide(count, total)),
        )

    probs = _let(counts, to_probs)
    return sqrt(
        F.abs(
            _array_sum(
                zip_with(
                    probs, reference_probs, lambda p, q: kl_term(p, q) + kl_term(q, p)
                )
            )
        )
        / 2
    )


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Relies on sorting to make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *(key(get(sorted_items, i + step)) for step in (-1, 1))
            ),
        )

    return _let(sort_array(items), keep_duplicates)


def _repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Integers sort much faster than strings, so trigrams are first matched by a hash whose low bits hold their
    position. Only the matching candidates are then compared as text.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def resolve_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(concat_ws(" ", *get_trigram(pos)).alias("text"), pos.alias("at"))

    positions = sequence(lit(0), size(words) - 3)
    hashes = transform(
        positions,
        lambda pos: xxhash64(*get_trigram(pos))
        .bitwiseAND(~_POSITION_MASK)
        .bitwiseOR(pos),
    )
    candidates = transform(
        _find_duplicates_by_key(
            hashes, lambda packed: packed.bitwiseOR(_POSITION_MASK)
        ),
        resolve_trigram,
    )
    duplicates = _find_duplicates_by_key(candidates, lambda trigram: trigram["text"])
    covered = flatten(
        transform(
            duplicates,
            lambda trigram: array(trigram["at"], trigram["at"] + 1, trigram["at"] + 2),
        )
    )
    return when(size(words) > 3, size(array_distinct(covered))).otherwise(0)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return _let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def fit_references(
    docs_df: DataFrame, n_top_words: int = COMMON_WORDS
) -> list[LanguageReference]:
    """Fit one reference per ``lang`` from all its texts, skipping null languages and languages with no words.

    Ties in word frequency are broken lexicographically. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    texts_df = select_id_and_text(docs_df, lang=col("lang").cast("string")).filter(
        col("lang").isNotNull()
    )
    doc_counts_df = texts_df.select(
        "lang", explode(array(count_char_classes(col("text")))).alias("counts")
    )
    class_counts_df = doc_counts_df.groupBy("lang").agg(
        array(*(F.sum(col("counts")[i]) for i in range(_NUM_CHAR_CLASSES))).alias(
            "classes"
        )
    )
    word_counts_df = stored(
        texts_df.select("lang", explode(_words(col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # Spark keeps only each task's top-ranked words before shuffling for this window.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    ranked_df = word_counts_df.withColumn("rank", rank).filter(
        col("rank") <= n_top_words
    )
    words_by_rank = sort_array(collect_list(struct("rank", "word", "count")))
    top_words_df = ranked_df.groupBy("lang").agg(words_by_rank.alias("common"))
    totals_df = word_counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    rows = (
        class_counts_df.join(top_words_df, "lang")
        .join(totals_df, "lang")
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values.")

    def build_reference(
        lang: str, class_counts: list[float], top_words: list, total: int
    ) -> LanguageReference:
        counts = [count for _, _, count in top_words]
        word_shares = [count / total for count in [*counts, total - sum(counts)]]
        class_shares = [count / sum(class_counts) for count in class_counts]
        return LanguageReference(
            lang, class_shares, [word for _, word, _ in top_words], word_shares
        )

    return [build_reference(*row) for row in rows]


def _compute_reference_distances(
    references: list[LanguageReference],
    lang: Column,
    class_counts: Column,
    words: Column,
) -> Column:
    """Return the distances to the reference for ``lang``, falling back to the nearest reference if it has none."""
    all_refs = from_json(
        lit(json.dumps(list(map(asdict, references)))),
        f"array<struct<{_REFERENCE_SCHEMA}>>",
    )
    lang_refs = F.filter(all_refs, lambda reference: reference["lang"] == lang)

    def compute_distances(reference: Column) -> Column:
        counts = transform(
            reference["words"],
            lambda word: size(words) - size(array_remove(words, word)),
        )
        return struct(
            jensen_shannon_distance(
                _append_remainder(counts, size(words)), reference["word_shares"]
            ).alias("word_distance"),
            jensen_shannon_distance(class_counts, reference["class_shares"]).alias(
                "class_distance"
            ),
            reference["lang"].alias("reference_lang"),
        )

    return array_min(
        transform(
            when(size(lang_refs) > 0, lang_refs).otherwise(all_refs), compute_distances
        )
    )


def evaluate_quality(
    docs_df: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, five counts, ``base_failed``, ``kept``, both distances and ``reference_lang`` for each row.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``. A document with too few words or too many repeated words is
    ``base_failed``. Any other is ``kept`` unless a distance exceeds its threshold.

    Null text is treated as empty, so it fails and has null distances. A null or unknown ``lang`` falls back to
    the nearest reference; without references only the base rules apply. Duplicate rows and null ids are
    evaluated like any other, and empty input produces no rows.
    """
    text = col("text")

    def compute_metrics(words: Column, class_counts: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _repeated_trigram_words(words),
            "n_characters": _array_sum(class_counts),
        }
        nearest = _compute_reference_distances(
            references, col("lang"), class_counts, words
        )
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            nearest.alias("nearest"),
        )

    def exceeds_threshold(
        distance_field: str,
        threshold: float,
        sample_size: Column,
        min_size: int,
        n_bins: int,
    ) -> Column:
        sampling_noise = (n_bins - 1) / (8 * log(2)) / greatest(sample_size, lit(1))
        is_exceeded = (
            col("nearest")[distance_field] ** 2
            > threshold**2 + rules.chance * sampling_noise
        )
        return (sample_size >= min_size) & coalesce(is_exceeded, lit(False))

    metrics = _let(
        _words(text),
        lambda words: _let(
            count_char_classes(text),
            lambda class_counts: compute_metrics(words, class_counts),
        ),
    )
    # Emit the metrics from a generator so they are computed once, regardless of downstream projections and filters.
    metrics_df = select_id_and_text(docs_df, lang=col("lang").cast("string")).select(
        "doc_id", inline(array(metrics))
    )

    n_words = col("n_words")
    n_characters = col("n_characters")
    n_word_bins = max(
        (len(reference.word_shares) for reference in references), default=1
    )
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_class_outlier = exceeds_threshold(
        "class_distance",
        rules.max_class_distance,
        n_characters,
        rules.min_characters_to_judge,
        _NUM_CHAR_CLASSES,
    )
    is_word_outlier = exceeds_threshold(
        "word_distance",
        rules.max_word_distance,
        n_words,
        rules.min_words_to_judge,
        n_word_bins,
    )
    return metrics_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~is_class_outlier & ~is_word_outlier).alias("kept"),
        "nearest.*",
    )
