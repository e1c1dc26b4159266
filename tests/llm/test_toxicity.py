import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formline.llm.lexicon import Lexicon, allowed_edits
from formline.llm.queries import read_labels, toxicity_scores
from formline.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from formline.llm.words import LetterWords, lower_code_points
from tests.llm import plain
from tests.llm.made_up import documents, to_sorted_tuples, odd_rows, make_prose, words

# These insults and all toxic text below are synthetic test data.
INSULTS = ["blockhead", "dunce", "numbskull", "nitwit"]
MODEL = ToxicityModel(Lexicon(dict.fromkeys(INSULTS, 1.0)))
SPELLINGS = st.text("abé", min_size=1, max_size=11)


def assess(*texts: str, model: ToxicityModel = MODEL) -> list[dict]:
    return model.assess_chunk(pa.array(texts)).to_pylist()


def make_text_with_words(extra_words: list[str], seed: int) -> str:
    all_words = words(100, seed) + extra_words
    random.Random(seed).shuffle(all_words)
    return " ".join(all_words)


@settings(max_examples=300, deadline=None)
@given(
    st.sets(SPELLINGS | SPELLINGS.map(lambda stem: f"{stem}*"), max_size=12),
    st.sets(SPELLINGS, max_size=30),
)
def test_automata_match_edit_distance_reference(terms, query_words):
    query_words, lexicon = [*sorted(query_words), "ab" * 40], Lexicon(
        dict.fromkeys(terms, 1.0)
    )
    tokenized = LetterWords.of(*lower_code_points(pa.array(query_words)))
    matches = {
        (query_words[w], lexicon.terms[t], edits)
        for w, t, edits in lexicon.matches(tokenized.letters, tokenized.letter_bounds).T
    }
    prefix_matches = {
        (word, term, 0)
        for word in query_words
        for term in terms
        if term[-1] == "*" and word.startswith(term[:-1])
    }
    distances = (
        (word, term, plain.edit_distance(word, term))
        for word in query_words
        for term in terms
        if term[-1] != "*"
    )
    assert matches == prefix_matches | {
        (word, term, edits)
        for word, term, edits in distances
        if word[0] == term[0] and edits <= allowed_edits(term)
    }


def test_detects_misspellings_and_leetspeak():
    actual = assess(
        "NUMBSKULL!", "numskul", "blokhead", "n1tw1t", "nitwit$$$", "bock", "once"
    )
    assert [(row["n_hits"], row["n_misspelt"]) for row in actual] == [
        (1, 0),
        (1, 1),
        (1, 1),
        (1, 0),
        (1, 0),
        (0, 0),
        (0, 0),
    ]


def test_quoted_insults_score_lower_than_direct_insults():
    filler = make_prose(60, 1)
    endings = (
        "You are a blockhead and a nitwit.",
        "What a blockhead and a nitwit.",
        "The note read: “You are a blockhead and a nitwit.”",
        'Someone said "blockhead" and "nitwit" there.',
    )
    targeted, untargeted, quoted, reported = (
        row["score"] for row in assess(*(f"{filler} {ending}" for ending in endings))
    )
    assert targeted > untargeted > 0.3 > quoted > reported


def test_context_is_per_document_and_apostrophes_are_not_quotes():
    baseline = assess("nitwit")[0]
    assert assess('you said "so', "nitwit", 'so" you')[1] == baseline
    unquoted = assess(
        "it's nitwit o'clock",
        '"so" nitwit "so"',
        f'"{make_prose(40, 1)} nitwit {make_prose(40, 2)}"',
    )
    assert [row["n_quoted"] for row in unquoted] == [0, 0, 0]


def test_learned_lexicon_excludes_words_specific_to_duplicated_text(spark):
    rng = random.Random(1)
    rows = [
        (seed, make_text_with_words(rng.sample(INSULTS, 3), seed)) for seed in range(60)
    ]
    rows += [
        (100 + i, make_text_with_words([*INSULTS, "bystander"], 99)) for i in range(10)
    ]
    rows += [
        (200 + seed, make_text_with_words(["dance"] * (seed % 3), 200 + seed))
        for seed in range(400)
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in rows] + [
        (None, 1),
        (0, None),
        (1, 0),
        (2, 1),
    ]
    model = fit_toxicity(
        documents(spark, rows),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )
    assert model.lexicon.terms == sorted(INSULTS) and model.harmless == ("dance",)
    test_cases = [
        ["blokhead", "nitwitt", "numbskul", "dunse"],
        ["dance"] * 5,
        ["bystander"] * 3,
    ]
    actual = assess(
        *(make_text_with_words(extra_words, 1000) for extra_words in test_cases),
        model=model,
    )
    assert [row["score"] >= 0.3 for row in actual] == [True, False, False]


def test_edge_case_rows(spark):
    rows = [*odd_rows(), (20, make_prose(3000, 1) + " you nitwit" * 60)]
    docs = documents(spark, rows)
    actual = score_toxicity(docs, MODEL).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.predicted) for row in actual
    ) == to_sorted_tuples((doc_id, int(doc_id == 20)) for doc_id, _ in rows)
    assert all(0 < row.score <= 1 for row in actual)
    assert to_sorted_tuples(drop_toxic(docs, MODEL).collect()) == to_sorted_tuples(
        row for row in docs.collect() if row.doc_id != 20
    )


@pytest.mark.parametrize(
    "labels", [[], [(4, 1)], [(1, 1), (2, 0)], [(5, 1), (10, 0), (11, 1), (None, None)]]
)
def test_falls_back_to_seed_terms_with_too_few_labels(spark, labels):
    model = fit_toxicity(
        documents(spark, odd_rows()),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        ["Dunce"],
    )
    assert model.lexicon.terms == ["dunce"]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        score_toxicity(
            docs,
            fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int")),
        ).collect()
        == []
    )


def test_held_out_precision_and_recall(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    held_out = (
        toxicity_scores(spark, tables_dir)
        .filter("held_out")
        .join(read_labels(spark, tables_dir), "doc_id")
    )
    confusion = {
        (row.toxic, row.predicted): row["count"]
        for row in held_out.groupBy("toxic", "predicted").count().collect()
    }
    assert confusion[1, 1] > 0.93 * (
        confusion[1, 1] + max(confusion.get((1, 0), 0), confusion.get((0, 1), 0))
    )
