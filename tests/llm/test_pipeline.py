"""The corpus pipeline from documents to shards, on made-up documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, whole int, size int, odds double, target string"
SYLLABLES = {"en": ["the", "ing", "th", "wh", "ed", "ow", "sh"], "fr": ["é", "que", "eau", "ç", "oi", "è", "ou"]}


def written_tables(spark, folder, rows, items):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def prose(rng, lang, count=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) + f"{'x' * int(rng.integers(0, 4))}" for _ in range(count))


def test_documents_pass_through_all_stages(spark, tmp_path):
    rng = np.random.default_rng(12)
    langs = ["en", "fr"] * 150
    texts = [prose(rng, lang) for lang in langs]
    item = prose(rng, "en", 30)
    further = [
        (1000, texts[0], "en"), (None, texts[1], "fr"),  # copies
        (1001, f"{prose(rng, 'en')} {item} {prose(rng, 'en')}", "en"),  # holds a benchmark item
        (None, prose(rng, "fr"), None), (1002, None, None), (1003, "", "en"), (1004, "123 456", "en"),
    ]
    rows = [(i, text, lang) for i, (text, lang) in enumerate(zip(texts, langs))] + further
    rows = [(i, text, lang, "only", 0, 7, 8, 0.5, "t") for i, text, lang in rows]
    shards = corpus_pipeline.run(spark, written_tables(spark, tmp_path, rows, [(1, item), (2, None)])).toPandas()
    assert sorted(shards.columns) == sorted([*(field.split()[0] for field in DOCS.split(", ")), "shard", "slot"])
    assert (shards["whole"] == 7).all() and (shards["size"] == 8).all() and (shards["target"] == "t").all()
    kept = set(shards["text"])
    assert further[3][1] in kept and len(kept & set(texts)) >= 0.97 * len(texts)
    assert not {1000, 1001, 1002, 1003, 1004} & set(shards["doc_id"].dropna())
    assert set(shards.loc[shards["text"] == texts[1], "doc_id"]) <= {1}
    assert 1.4 * len(kept) < len(shards) < 1.6 * len(kept) and shards["text"].value_counts().max() == 2
    for _, shard in shards.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_an_empty_table_passes_through(spark, tmp_path):
    assert corpus_pipeline.run(spark, written_tables(spark, tmp_path, [], [])).isEmpty()
