"""Queries that apply each operator to the full ``documents`` table in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from formline.llm import (
    boilerplate,
    language_id,
    language_model,
    near_duplicates,
    packing,
    pieces,
    quality,
    toxicity,
)
from formline.llm.token_files import read_token_files, write_token_files
from formline.llm.tokens import TokenStream, resolve_tokenizer_path
from formline.sources.scratch import new_work_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
PACKED_END_ID = 1
FILED_END_ID = 2


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for the rows in ``fold``, assigned deterministically by hashing ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's histograms, and quality filter result."""
    docs = read_documents(spark, tables_dir)
    return quality.evaluate_quality(docs, quality.fit_references(docs))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the ``held_out`` quarter are excluded from training."""
    docs = read_documents(spark, tables_dir)
    held_out = in_fold(2, 4)
    scores = toxicity.score_toxicity(
        docs,
        toxicity.fit_toxicity(docs, read_labels(spark, tables_dir).filter(~held_out)),
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "n_hits",
        "n_misspelt",
        "n_quoted",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability and perplexity. The ``held_out`` tenth is excluded from training."""
    return language_model.score_documents(
        read_documents(spark, tables_dir), trains=~in_fold(0, 10)
    )


def packed_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    stream = TokenStream.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), PACKED_END_ID
    )
    doc_pieces = packing.explode_pieces(
        packing.pack(read_documents(spark, tables_dir), stream)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return doc_pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    config = near_duplicates.SimilarityConfig(shingle_words=4)
    return near_duplicates.group_near_duplicates(
        read_documents(spark, tables_dir), config
    )


def sentence_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = pieces.PieceModel.from_file(
        resolve_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)
    )
    return pieces.encode_documents(read_documents(spark, tables_dir), model)


def token_file_contents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    stream = TokenStream.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), FILED_END_ID
    )
    folder = new_work_folder(spark, "tokens")
    write_token_files(read_documents(spark, tables_dir), stream, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def texts_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines shared by many sources and return each document's cleaned text and line counts."""
    cleaned = boilerplate.remove_boilerplate(read_documents(spark, tables_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's most likely language. The ``held_out`` third is excluded from training."""
    docs = read_documents(spark, tables_dir)
    held_out = in_fold(1, 3)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
