import random
import re
from collections import Counter
from math import log2, sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from formline.llm.quality import (
    QualityRules,
    count_char_classes,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from formline.llm.queries import quality_verdicts, read_labels
from tests.llm import plain
from tests.llm.made_up import (
    LANGUAGES,
    documents,
    to_sorted_tuples,
    odd_rows,
    make_prose,
    words,
)


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(
        documents(
            spark,
            [
                (seed, make_prose(300, seed, lang), lang)
                for seed in range(20)
                for lang in LANGUAGES
            ],
        )
    )


def reference_counts(text: str | None) -> tuple:
    tokens = plain.split_words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if plain.split_words(line)]
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_counts_match_python_reference_on_edge_case_rows(spark, references):
    rng = random.Random(1)
    noise = [
        (
            100 + n,
            "".join(
                rng.choices(["a", "A", "é", "#|", " ", " ", "\n", "\r\n", "\t"], k=n)
            ),
        )
        for n in range(300)
    ]
    rows = odd_rows() + noise
    actual = evaluate_quality(documents(spark, rows), references).collect()
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert all(row.kept is False for row in actual if row.base_failed)


def test_char_class_counts_and_jensen_shannon_distance(spark):
    def distance(counts, probabilities):
        return jensen_shannon_distance(lit(counts), lit(probabilities))

    df = spark.range(1).select(
        count_char_classes(lit("ab é漢 XÜ 12\n.,#😀")),
        distance([2.0, 6.0], [0.25, 0.75]),
        distance([3.0, 0.0], [0.0, 1.0]),
        distance([1.0, 1.0], [1.0, 0.0]),
        distance([0.0, 0.0], [1.0, 0.0]),
    )
    partial_overlap_distance = sqrt((0.5 * log2(2 / 3) + 0.5 + log2(4 / 3)) / 2)
    assert tuple(df.first()) == (
        [2, 3, 2, 2, 2, 1, 2, 2],
        0.0,
        1.0,
        pytest.approx(partial_overlap_distance),
        None,
    )


def test_references_contain_common_words_per_language(references):
    assert {reference.lang: set(reference.words[:6]) for reference in references} == {
        lang: set(common_words) for lang, (common_words, _) in LANGUAGES.items()
    }
    assert all(
        sum(reference.word_shares) == pytest.approx(1) == sum(reference.class_shares)
        for reference in references
    )


def test_keeps_prose_and_rejects_low_quality_text(spark, references):
    # Synthetic low-quality texts: all caps, symbol runs, a keyword list, and prose with the wrong language label.
    keywords = " ".join(word for word in words(500, 3) if len(word) > 3)
    low_quality_texts = (
        make_prose(200, 1).upper(),
        "%%% ".join(words(200, 2)),
        keywords,
        make_prose(200, 4, "east"),
    )
    rows = [(-1 - i, text, "north") for i, text in enumerate(low_quality_texts)]
    rows += [
        (size, make_prose(size, size, lang), lang)
        for size in (50, 60, 200, 5000)
        for lang in LANGUAGES
    ]
    rows += [
        (1, make_prose(200, 5, "south"), None),
        (2, make_prose(200, 6, "east"), "unheard of"),
    ]
    actual = evaluate_quality(documents(spark, rows), references).collect()
    assert [
        row for row in actual if row.kept != (row.doc_id > 0) or row.base_failed
    ] == []
    assert {
        row.doc_id: row.reference_lang for row in actual if row.doc_id in (1, 2)
    } == {1: "south", 2: "east"}


def test_short_text_is_not_rejected_by_histogram_distance(spark, references):
    actual = evaluate_quality(
        documents(spark, [(1, "SO LOUD", "north")]),
        references,
        QualityRules(min_words=1),
    ).first()
    assert actual.kept and actual.class_distance > 0.5


def test_empty_table_and_no_references(spark, references):
    assert (
        fit_references(documents(spark, []))
        == fit_references(documents(spark, odd_rows()))
        == []
    )
    assert evaluate_quality(documents(spark, []), references).collect() == []
    assert (
        evaluate_quality(documents(spark, [(1, make_prose(100, 1).upper())]), [])
        .first()
        .kept
    )


def test_quality_plan_has_no_python_udf_or_shuffle(spark, references):
    docs = spark.range(3).select(
        col("id").alias("doc_id"), F.hex("id").alias("text"), lit("north").alias("lang")
    )
    plan = (
        evaluate_quality(docs, references)
        .filter("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_verdicts_agree_with_quality_labels(spark, medium_tables):
    labelled_verdicts = quality_verdicts(spark, medium_tables).join(
        read_labels(spark, medium_tables), "doc_id"
    )
    keep_rates = dict(
        labelled_verdicts.filter(~col("base_failed"))
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.2
