"""Synthetic test documents: text in artificial languages and edge-case rows that tend to break operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Maps each synthetic language to its stopwords and the syllables used to generate all other words.
LANGUAGES = {
    "north": (
        "the of and to in is".split(),
        "th er an re on ed ing st ou ly nd ha".split(),
    ),
    "south": (
        "de la que el los y".split(),
        "ción ado ñe rri ll as mi bo ez ue ja có".split(),
    ),
    "east": ("и в не на что он".split(), "ст но то ни ра во ко ли пр ен ов ал".split()),
}
# Column names that the operators use internally, included to test for name collisions.
CLASHING_COLUMNS = (
    "row found score n_words lines places place line text_key site word count node sketch digest kept draw "
    "ids start part trains columns first_row held_out toxic rejected n_removed_lines"
).split()
LONG_TEXT_WORDS = 60_000


def words(num_words: int, seed: int, lang: str = "north") -> list[str]:
    rng, (stopwords, syllables) = random.Random(seed), LANGUAGES[lang]
    return [
        (
            rng.choice(stopwords)
            if rng.random() < 0.4
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def make_prose(num_words: int, seed: int, lang: str = "north") -> str:
    """Generate text with one sentence of up to twelve words per line."""
    tokens = words(num_words, seed, lang)
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def odd_rows() -> list[tuple]:
    """Return edge-case ``(doc_id, text)`` rows: nulls, blanks, duplicate rows and IDs, extreme lengths, rare characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c "),
        (4, "one"),
        (5, make_prose(80, 5)),
        (5, make_prose(80, 5)),
        (6, make_prose(70, 6)),
        (6, make_prose(70, 7, "south")),
        (None, make_prose(60, 8)),
        (None, None),
        (-9, "12 34 !!! \x00 56"),
        (2**62, "ÉTÉ İ ß 😀 漢字 é ▁ a\xa0b c <|endoftext|> it's"),
        (10, make_prose(LONG_TEXT_WORDS, 10)),
        (11, "x" * 20_000),
        (12, "again " * 3000),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding ``n_chars`` and ``CLASHING_COLUMNS``."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id bigint, text string, lang string, source string"
    ).coalesce(num_partitions)
    return df.withColumns(
        {"n_chars": length("text").cast("bigint")}
        | dict.fromkeys(CLASHING_COLUMNS, lit("extra"))
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to sorted tuples so that results containing nulls and duplicates can be compared."""
    return sorted(map(tuple, rows), key=repr)
