import random
import re
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from formline.llm.boilerplate import (
    drop_boilerplate,
    hash_lines,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.made_up import documents, to_sorted_tuples, odd_rows


def reference_remove_boilerplate(rows: list[tuple], min_sites: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(" \t\r\x0b\x0c")

    sites_by_line, results = defaultdict(set), []
    for _, text, _, source in rows:
        for line in (text or "").split("\n"):
            sites_by_line[normalize(line)] |= {source} - {None}
    for doc_id, text, *_ in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or len(sites_by_line[normalize(line)]) < min_sites
        ]
        results.append(
            (
                doc_id,
                None if text is None else "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_removal_matches_reference_on_edge_cases(spark):
    rng = random.Random(1)
    sources = [None, "", *"abcdef", *"hhhh"]
    lines = [
        "",
        " ",
        *(f"{pad}line {i}{pad}" for i in range(150) for pad in ("", " \r")),
    ]
    rows = [
        (
            100 + n,
            "\n".join(rng.choices(lines, k=rng.randint(1, 6))),
            None,
            rng.choice(sources),
        )
        for n in range(250)
    ]
    rows += [(*row, None, rng.choice(sources)) for row in odd_rows()] + rows[:5]
    expected = reference_remove_boilerplate(rows, 4)
    assert 100 < sum(row[3] for row in expected) < 700
    assert to_sorted_tuples(
        remove_boilerplate(documents(spark, rows), min_sites=4).collect()
    ) == to_sorted_tuples(expected)


def test_only_lines_near_the_threshold_are_counted_exactly(spark):
    """Line n appears on n sites. Every line is classified correctly even though the sketch is off by several sites."""
    rows = [
        (
            site,
            "\n".join(f"line {site_count}" for site_count in range(site + 1, 400)),
            None,
            f"site {site}",
        )
        for site in range(400)
    ]
    boilerplate_lines = find_boilerplate_lines(
        hash_lines(documents(spark, rows)), min_sites=150, sketch_bits=8
    ).collect()
    exact_counts = sorted(row.sites for row in boilerplate_lines if row.exact)
    assert (
        len(boilerplate_lines) == 250
        and exact_counts[:20] == list(range(150, 170))
        and len(exact_counts) < 100
    )


def test_keeps_single_site_duplicates_and_drops_boilerplate_only_documents(spark):
    rows = [
        (doc_id, f"menu\ntext {doc_id}\nfooter", "north", "hot") for doc_id in range(50)
    ]
    rows += [
        (50, "footer\n \nfooter", None, "a"),
        (51, "footer\nown", None, "b"),
        (52, "", None, "c"),
        (53, None, None, None),
    ]
    expected = [
        (doc_id, f"menu\ntext {doc_id}", "north", "hot") for doc_id in range(50)
    ] + [(51, "own", None, "b"), *rows[-2:]]
    cleaned_df = drop_boilerplate(documents(spark, rows), min_sites=3)
    assert cleaned_df.dtypes == documents(spark, rows).dtypes
    assert to_sorted_tuples(cleaned_df.collect()) == to_sorted_tuples(
        documents(spark, expected).collect()
    )


def test_empty_table(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []


def test_no_python_runs_on_the_executors(spark):
    docs_df = spark.range(3).select(
        col("id").alias("doc_id"),
        F.hex("id").alias("text"),
        F.hex("id").alias("source"),
    )
    for df in (
        hash_lines(docs_df),
        find_boilerplate_lines(hash_lines(docs_df)),
        remove_boilerplate(docs_df),
    ):
        assert not re.search(
            "Python|Arrow|RDD", df._jdf.queryExecution().executedPlan().toString()
        )
