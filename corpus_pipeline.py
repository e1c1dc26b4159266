"""Five-stage pipeline from raw documents to packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve their input
columns. See each operator for how it handles nulls, duplicates and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formline.llm import boilerplate, language_id, near_duplicates, packing, toxicity
from formline.llm.queries import (
    PACKED_END_ID,
    WORD_TOKENIZER,
    read_documents,
    read_labels,
)
from formline.llm.runtime import stored
from formline.llm.tokens import TokenStream, resolve_tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table in ``sf_dir`` and drop toxic documents."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_labels(spark, sf_dir))
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be identified as one of the corpus's languages."""
    return language_id.drop_unidentified(
        docs, language_id.fit_language_identifier(docs)
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents that contained only those lines."""
    return boilerplate.drop_boilerplate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 token ids, each with its boundary records and ``doc_ids``."""
    sequences = packing.pack(
        docs,
        TokenStream.from_file(resolve_tokenizer_path(WORD_TOKENIZER), PACKED_END_ID),
    )
    return sequences.withColumn("doc_ids", col("pieces.doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
