"""Corpus jobs, each applying one operator with its production settings to a whole table."""

import os
from os import PathLike
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.errors import SettingsError
from hearthmap.llm import bpe
from hearthmap.llm.decontamination import Decontaminator
from hearthmap.llm.extraction import MainTextExtractor
from hearthmap.llm.language import LanguageIdentifier
from hearthmap.llm.licenses import LicenseScanner
from hearthmap.llm.lines import LineDeduplicator
from hearthmap.llm.near_duplicates import NearDuplicateDetector
from hearthmap.llm.toxicity import ToxicityTrainer
from hearthmap.session import job
from hearthmap.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7


@job
def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, n_folds=3)
    model = ToxicityTrainer().fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    prediction = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


@job
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by 5-word shingle Jaccard similarity >= 0.85, marking one each as kept."""
    return NearDuplicateDetector(threshold=0.85).groups(
        read_table(spark, data_dir, "documents")
    )


@job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, n_folds=4)
    predictions = LanguageIdentifier().fit_predict(docs, is_training=~is_held_out)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


@job
def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every web page."""
    articles = MainTextExtractor().extract(read_table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "repeated_chars"
    )


@job
def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        LineDeduplicator().apply(docs).withColumn("n_removed", F.size("removed_lines"))
    )


@job
def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's licenses, with the count and word range of base-name matches."""
    scanned = LicenseScanner().scan(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "names", F.expr("filter(spans, span -> span.base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.first_word) AS first_word",
        "array_max(names.first_word) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.similarity), 0D) AS score",
        "spans",
    )


@job
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document has half of a benchmark item or 13 consecutive words of one."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator(long_tile=13).report(docs, items)


@job
def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | PathLike | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both results."""
    docs = read_table(spark, data_dir, "documents")
    return token_digests(docs, tokenizer_dir).drop("packed_ids")


def token_digests(
    docs: DataFrame, tokenizer_dir: str | PathLike | None = None
) -> DataFrame:
    """Return each document's packed ids, token count, and SHA-256 of the ids and decoded text.

    The vocabulary is read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
    variable.
    """
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise SettingsError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    vocabulary = bpe.Vocabulary.load(Path(vocabulary_dir, VOCABULARY_FILE))
    return bpe.encode_and_decode(docs, vocabulary).selectExpr(
        "doc_id",
        "octet_length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "packed_ids",
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the id string's CRC-32 modulo `n_folds` is `fold`. Null ids are in no fold."""
    return F.expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}")
