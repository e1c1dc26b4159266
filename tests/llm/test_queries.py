"""Compare the corpus queries with their reference SQL and test the pipeline end to end."""

import random

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from formline.llm import queries, queries_sql
from formline.llm.tokens import resolve_tokenizer_path
from tests.llm.made_up import (
    LANGUAGES,
    documents,
    to_sorted_tuples,
    odd_rows,
    make_prose,
)


@pytest.mark.parametrize("name", ["near_duplicate_groups", "texts_without_boilerplate"])
def test_query_matches_reference_sql(spark, medium_tables, name):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_tables}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(getattr(queries_sql, name.upper()))
    actual = getattr(queries, name)(spark, medium_tables)
    assert actual.columns == expected.columns
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected.fetchall())


def write_folder(spark, tables_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{tables_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    return str(tables_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    footer = "\nThe thering of anred."
    languages = {doc_id: rng.choice(list(LANGUAGES)) for doc_id in range(100, 300)}
    clean_texts = {
        doc_id: make_prose(90, doc_id, lang) for doc_id, lang in languages.items()
    }
    rows = [
        (doc_id, text + footer, languages[doc_id], f"site {doc_id % 12}")
        for doc_id, text in clean_texts.items()
    ]
    # Synthetic toxic documents. Only half of them are labelled.
    rows += [
        (doc_id, make_prose(90, doc_id) + " blockhead nitwit dunce", "north", "site 0")
        for doc_id in range(300, 340)
    ]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(100, 320)]
    rows += [
        (400, "καλημέρα κόσμε " * 30, None, "site 1"),
        (401, "12 34", "north", "site 1"),
        (402, None, None, None),
    ]
    rows += [
        (403, footer, "north", "site 2"),
        (404, clean_texts[100] + " and", languages[100], "site 3"),
        rows[1],
    ]

    sequences = sorted(
        corpus_pipeline.run(
            spark, write_folder(spark, tmp_path, rows, labels)
        ).collect()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = [
        token
        for text in clean_texts.values()
        for token in [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    ]
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == set(clean_texts)
    assert [
        token
        for row in sequences
        for token in np.frombuffer(row.ids, "<u4")[: row.n_tokens].tolist()
    ] == expected


@pytest.mark.parametrize(
    "rows", [[], [(*row, "north") for row in odd_rows()]], ids=["empty", "odd"]
)
def test_stages_preserve_schema_on_edge_case_and_empty_tables(spark, tmp_path, rows):
    tables_dir = write_folder(spark, tmp_path, rows, [(None, None), (5, 0)])
    docs = queries.read_documents(spark, tables_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, tables_dir)
        assert result.dtypes == docs.dtypes and bool(result.count()) == bool(rows)
    assert bool(corpus_pipeline.pack(spark, docs, tables_dir).count()) == bool(rows)
