"""What the jobs write: folded tables, quarantined rows, feature tables, prediction files with one header, reports,
and the trained model table; and the refusals and failures they promise."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from cardlens.plans import listings, vectors


def test_load_listings_writes_accepted_and_quarantined(spark, odd_dir, tmp_path):
    out = str(tmp_path / "l")
    got = listings.load_listings(spark, odd_dir, out_dir=out)
    ok = spark.read.parquet(f"{out}/accepted")
    bad = spark.read.parquet(f"{out}/quarantined")
    assert ok.count() + bad.count() == spark.read.parquet(f"{odd_dir}/listings.parquet").count() == got.count()
    reasons = {r[0] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_id", "null_card", "bad_label", "label_on_test"} and "bad_label" in reasons


def test_feature_table_is_tagged_with_encoders(spark, odd_dir, tmp_path):
    out = str(tmp_path / "v")
    vectors.build_feature_table(spark, odd_dir, out_dir=out)
    t = spark.read.parquet(f"{out}/features")
    tags = t.select("img_encoder", "txt_encoder").distinct().collect()
    assert [tuple(r) for r in tags] == [("img-vit16-384-v2", "txt-mini12-256-v2")]
    assert {r[0] for r in t.select("split").distinct().collect()} == {"train", "test"}


def test_csv_listings_load_like_the_same_parquet_table(spark, tmp_path):
    # made-up listings: quoted commas, quotes and line breaks; ids written as floats; no row to quarantine
    rows = [(1, 'a "big", red\nbox', None, 10, 1.0, "train"), (2, "NA", "x, y", 10, 0.0, "train"),
            (3, "plain", "two\nlines", 11, None, "test")]
    schema = "id long, title string, description string, card_identifier_id long, label double, split string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "listings.parquet"))
    (tmp_path / "listings.csv").write_text(
        'split,label,card_identifier_id,id,description,title\n'
        'train,1.0,10.0,1,,"a ""big"", red\nbox"\n'
        'train,0.0,10.0,2,"x, y",NA\n'
        'test,,11.0,3,"two\nlines",plain\n'
    )
    table = listings.load_listings(spark, str(tmp_path)).collect()
    csv = listings.load_listings(spark, str(tmp_path), csv_path=str(tmp_path / "listings.csv")).collect()
    assert len(table) == 3 and all(r["reason"] is None for r in table)
    assert sorted(table, key=lambda r: r["id"]) == sorted(csv, key=lambda r: r["id"])


def test_csv_ids_that_are_no_whole_numbers_are_quarantined(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("id,card_identifier_id,split,label\nx,1,train,1\n2,1.5,train,1\n3,1,train,?\n")
    got = listings.load_listings(spark, str(tmp_path), csv_path=str(tmp_path / "bad.csv")).collect()
    assert sorted(r["reason"] for r in got) == ["bad_label", "null_card", "null_id"]


def _header_lines(folder):
    files = [f for f in glob.glob(f"{folder}/part-*") if os.path.getsize(f) > 0]
    return [open(f).readline().strip() for f in files]


def test_predictions_files_and_missing_vectors(spark, odd_dir, tmp_path):
    out = str(tmp_path / "p")
    got = vectors.predict_test_relevance(spark, odd_dir, out_dir=out)
    assert all(h == "id,y_pred" for h in _header_lines(f"{out}/predictions"))
    miss = spark.read.parquet(f"{out}/rows_without_vectors")
    assert miss.count() == got.where(F.col("y_pred").isNull()).count()
    assert got.where("y_pred < 0 OR y_pred > 1").count() == 0
