"""Whole corpus jobs: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.decontamination import contaminated_passages
from cardlens.llm.jaccard_join import similar_documents
from cardlens.llm.language_id import learn_languages, with_language
from cardlens.llm.license_scan import scan_licences
from cardlens.llm.line_cleaning import clean_lines
from cardlens.llm.log_templates import without_recurring_lines
from cardlens.llm.mixing import mixture
from cardlens.llm.sharding import shard_of, shuffled_shards
from cardlens.llm.simhash_groups import near_duplicate_groups
from cardlens.llm.token_alignment import TokenizerPair, aligned_documents
from cardlens.llm.url_filter import judge_urls, learn_sites, page_words
from cardlens.sources.tables import read_table

SHARDS = 8
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def word_count(text_col: str = "text") -> Column:
    """Words of a text, parted by spaces, tabs and line ends; a null text has none."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def _held_out() -> Column:
    """A quarter of the documents, chosen by id, never teaches the language model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~_held_out()))
    judged = with_language(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: fingerprints of four-word shingles within four bits."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity and place."""
    return contaminated_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def ranked_source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2 and 1 in turn for the sources in order of their names, a null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (5.0, 2.0, 1.0))), place % 3 + 1).alias("weight"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a training mix of one and a half times the corpus takes."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mixture(docs, ranked_source_weights(docs), word_count(), budget_share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into eight shuffled shards and return where each went, and where it would go with a ninth."""
    shards = shuffled_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    return shards.select(
        "doc_id", size.alias("size"), F.crc32("text").alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL: by rule where one fits, else by the words in its host and path."""
    pages = read_table(spark, tables_dir, "pages")
    judged = judge_urls(pages.select("page_id", "url"), page_words(pages), learn_sites(), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_odds")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept after cleaning line by line."""
    docs = clean_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return docs.select("doc_id", *statistics, failed.alias("base_failed"), (~failed & F.col("mostly_prose")).alias("kept"), "lost_share")


def document_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines and sentences whose template recurs across documents."""
    docs = read_table(spark, tables_dir, "documents")
    return without_recurring_lines(docs).select("doc_id", "n_dropped_lines", "clean_text")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        F.col("licence_score").alias("score"),
    )


def document_token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how common the pairs of ids are that share bytes there.

    ``tokenizer_dir`` holds the two vocabulary files and is ``TOKENIZER_DIR`` unless given.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = TokenizerPair.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return aligned_documents(read_table(spark, tables_dir, "documents"), tokenizers, digest=True).withColumnRenamed("groups", "groups_sha256")


def document_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 in 100 of their four-word shingles, directly or through others."""
    return similar_documents(read_table(spark, tables_dir, "documents"), min_percent=85, shingle_words=4)
