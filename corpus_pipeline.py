"""The corpus pipeline: raw documents to shuffled training shards, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all rows that the stage before it kept. ``run`` writes every
stage's result to the shared checkpoint folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.decontamination import without_benchmark_passages
from cardlens.llm.jobs import ranked_source_weights, word_count
from cardlens.llm.language_id import in_known_language, learn_languages
from cardlens.llm.mixing import mixture, repeated
from cardlens.llm.sharding import shuffled_shards
from cardlens.llm.simhash_groups import first_of_each_group
from cardlens.llm.tables import written
from cardlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose text isn't mostly in one language of the corpus.

    So null and empty texts go. Repeated rows stay; a table without any language label keeps nothing.
    """
    return in_known_language(docs, learn_languages(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    A row without an id stays if no other document is near; of equal texts without ids, one does.
    """
    return first_of_each_group(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark. Null texts and items match nothing."""
    return without_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources come near their target weights.

    A null source is a source, and documents without words follow the draw like others. All columns pass through, those
    named like columns of the mixture too.
    """
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    return repeated(mixture(rows, ranked_source_weights(docs), word_count())).select("_row.*")


def write_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle the mix into eight shards; adds each row's shard and slot. Null ids and texts are values like others."""
    return shuffled_shards(docs, shards=8)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. An empty table passes through all of them."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
