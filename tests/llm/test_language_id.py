import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from formline.llm.language_id import (
    TrainingConfig,
    drop_unidentified,
    fit_language_identifier,
    identify_languages,
)
from formline.llm.queries import predicted_languages, read_documents
from tests.llm.made_up import (
    LANGUAGES,
    documents,
    to_sorted_tuples,
    odd_rows,
    make_prose,
)

SHORT_TRAINING = TrainingConfig(steps=300)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_prose(1 + seed, seed, lang), lang)
        for seed in range(100)
        for lang in LANGUAGES
    ]
    return fit_language_identifier(documents(spark, rows + odd_rows()), SHORT_TRAINING)


def identify(model, *texts: str) -> list[dict]:
    return model.identify_chunk(pa.array(texts)).to_pylist()


def test_unseen_texts_of_any_length_are_identified(model):
    cases = [
        (make_prose(num_words, 1000 + num_words, lang), lang)
        for num_words in (4, 30, 3000)
        for lang in LANGUAGES
    ]
    predictions = identify(model, *(text for text, _ in cases))
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        (lang, False) for _, lang in cases
    ]


def test_prediction_uses_full_text(model):
    assert (
        identify(
            model, make_prose(2000, 1, "south") + " " + make_prose(9000, 2, "east")
        )[0]["lang_pred"]
        == "east"
    )


def test_unseen_scripts_and_noise_are_rejected(model):
    # Synthetic noise simulates a language that is not in the training data.
    predictions = identify(
        model, "καλημέρα κόσμε τι κάνεις σήμερα " * 20, "xqz wvkp fzzgx kkpwq " * 20
    )
    assert all(row["rejected"] and row["lang_pred"] in LANGUAGES for row in predictions)


def test_edge_case_rows(spark, model):
    rows = odd_rows()
    docs_df = documents(spark, rows)
    predictions = identify_languages(docs_df, model).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == to_sorted_tuples(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(
        (
            (row.score == 0 and row.rejected)
            if row.lang_pred == "und"
            else 0 <= row.score <= 1
        )
        for row in predictions
    )
    identified_df = drop_unidentified(docs_df, model)
    assert (
        identified_df.columns == docs_df.columns
        and identified_df.count() == sum(not row.rejected for row in predictions) >= 6
    )


def test_fit_is_independent_of_partitioning_and_retains_rare_language(spark):
    rows = [(seed, make_prose(30, seed), "north") for seed in range(500)] + [
        (500, make_prose(300, 1, "east"), "east")
    ]
    config = TrainingConfig(max_documents=40, steps=200)
    model_a, model_b = (
        fit_language_identifier(documents(spark, rows, num_partitions), config)
        for num_partitions in (1, 5)
    )
    assert (
        model_a.embeddings == model_b.embeddings
    ).all() and model_a.threshold == model_b.threshold
    assert identify(model_a, make_prose(50, 7, "east"))[0]["lang_pred"] == "east"


def test_monolingual_model_accepts_only_its_training_language(spark):
    docs_df = documents(
        spark, [(seed, make_prose(100, seed), "north") for seed in range(30)]
    )
    predictions = identify(
        fit_language_identifier(docs_df, SHORT_TRAINING),
        make_prose(50, 99),
        make_prose(50, 99, "east"),
    )
    assert [row["rejected"] for row in predictions] == [False, True]


def test_empty_table_and_no_labels(spark):
    assert (
        identify_languages(
            documents(spark, []), fit_language_identifier(documents(spark, []))
        ).collect()
        == []
    )
    unlabelled_df = documents(spark, odd_rows())
    predictions_df = (
        identify_languages(unlabelled_df, fit_language_identifier(unlabelled_df))
        .drop("doc_id")
        .distinct()
    )
    assert [tuple(row) for row in predictions_df.collect()] == [("und", 0.0, True)]


def test_held_out_accuracy_and_calibration(spark, medium_tables):
    held_out_df = (
        predicted_languages(spark, medium_tables)
        .filter("held_out")
        .join(read_documents(spark, medium_tables), "doc_id")
    )
    metrics = (
        avg(column.cast("double"))
        for column in (col("lang") == col("lang_pred"), col("score"), col("rejected"))
    )
    accuracy, confidence, rejection_rate = held_out_df.agg(*metrics).first()
    assert (
        accuracy > 0.97
        and confidence == pytest.approx(accuracy, abs=0.03)
        and rejection_rate < 0.02
    )
