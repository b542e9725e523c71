"""From delivered files, held as bytes in tables, to image vectors and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions import compose_text
from cardlens.operators.encoders import ChannelMeanEncoder, CodePointEncoder, MeanColourEncoder, embed_rgb, embed_strings, tensor_vectors
from cardlens.operators.images import IMAGE_SIZE, PIXEL_COLS
from cardlens.operators.model import mean_probability, score_with_heads
from cardlens.plans.estimator import RelevanceEnsemble, RelevanceEnsembleModel
from cardlens.plans.folds import folded_listings
from cardlens.plans.vectors import chosen_heads
from cardlens.session import cut_lineage, one_blas_thread_per_task, scratch_path, spread_for_cpu
from cardlens.sources.delivered import delivered_records
from cardlens.sources.image_bytes import decoded_files
from cardlens.sources.sinks import read_predictions, write_predictions
from cardlens.sources.tables import read_table

CARD = "card_identifier_id"


def item_images(files: DataFrame) -> DataFrame:
    """The files named after an item, ``{id}.jpg``, with that ``id``; other names, such as thumbnails', are left out."""
    named = files.withColumn("id", F.regexp_extract("path", r"(?:^|/)([0-9]+)\.jpg$", 1).try_cast("bigint"))
    return named.where("id is not null")


def embed_image_files(
    spark: SparkSession, tables_dir: str, encoder=None, size: int = IMAGE_SIZE, out_dir: str | None = None
) -> DataFrame:
    """One vector for each delivered image file, from its bytes: decoded, letterboxed, normalised and encoded.

    ``encoder`` maps a float32 batch ``[n, 3, size, size]`` to ``[n, d]``; the default is each channel's mean. ``status``
    is ``ok``, ``empty`` or ``undecodable``; size and vector are null unless it is ``ok``. Writes all files as
    ``image_files`` and those without an image as ``failed_files`` under ``out_dir`` (default: a fresh folder under the
    checkpoint folder).
    """
    one_blas_thread_per_task(spark)
    files = item_images(spread_for_cpu(read_table(spark, tables_dir, "image_files")))
    files = files.withColumn("bytes", F.octet_length("content"))
    photos = decoded_files(files, ("path", "id", "bytes"))
    ok = F.col("height") > 0
    done = photos.select(
        "path", "id", F.when(ok, "ok").when(F.col("bytes") > 0, "undecodable").otherwise("empty").alias("status"),
        F.when(ok, F.col("height")).alias("height"), F.when(ok, F.col("width")).alias("width"),
        tensor_vectors(encoder or ChannelMeanEncoder(), size)(*PIXEL_COLS).alias("emb"),
    )
    out_dir = (out_dir or scratch_path(spark, "embedded-files")).rstrip("/")
    done.write.mode("errorifexists").parquet(f"{out_dir}/image_files")
    done = spark.read.parquet(f"{out_dir}/image_files")
    done.where("status != 'ok'").select("path", "id", "status").write.mode("errorifexists").parquet(f"{out_dir}/failed_files")
    return done


def delivered_features(
    spark: SparkSession, tables_dir: str, out_dir: str, image_encoder=None, text_encoder=None, splits: tuple[str, ...] = ("train", "test"),
) -> DataFrame:
    """The delivered records of ``splits`` with id and card: label, split and the vectors of image and model text.

    ``image_encoder`` maps an RGB ``uint8[h, w, 3]`` image to a vector, ``text_encoder`` a list of model texts to one
    vector each; by default mean colours and code point shares. ``img_emb`` is null without a decodable image. Writes
    ``items_without_image`` and ``records_without_keys`` under ``out_dir``.
    """
    records = cut_lineage(delivered_records(read_table(spark, tables_dir, "listing_files")).where(F.col("split").isin(*splits)))
    records.where("reason is not null").write.mode("errorifexists").parquet(f"{out_dir}/records_without_keys")
    items = records.where("reason is null").select("id", CARD, "label", "split", compose_text("title", "description").alias("text"))

    files = item_images(spread_for_cpu(read_table(spark, tables_dir, "image_files")))
    listed = files.join(items.select("id").distinct(), "id", "left_semi")
    images = embed_rgb(decoded_files(listed, ("path", "id")), image_encoder or MeanColourEncoder(), "img_emb", spread=False)
    images = images.groupBy("id").agg(F.first("img_emb").alias("img_emb"))
    rows = cut_lineage(embed_strings(items, text_encoder or CodePointEncoder()).drop("text").join(images, "id", "left"))
    rows.where("img_emb is null").select("id", CARD).write.mode("errorifexists").parquet(f"{out_dir}/items_without_image")
    return rows


def predict_delivered_listings(
    spark: SparkSession, tables_dir: str, image_encoder=None, text_encoder=None, model_path: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score the test listings of newly delivered files: raw listing and image files in, a prediction file out.

    Encoders and reports are those of ``delivered_features``. The heads are those of ``model_path``, a model table that
    training wrote, or the stored ones. ``y_pred`` is the mean of their probabilities, null without a decodable image.
    Writes ``predictions``, with a header row, under ``out_dir`` (default: a fresh folder under the checkpoint folder).
    """
    out_dir = (out_dir or scratch_path(spark, "delivered-predictions")).rstrip("/")
    rows = delivered_features(spark, tables_dir, out_dir, image_encoder, text_encoder, ("test",))
    scored = score_with_heads(rows, chosen_heads(spark, tables_dir, model_path=model_path))
    return read_predictions(spark, write_predictions(scored.select("id", mean_probability("z").alias("y_pred")), f"{out_dir}/predictions"))


def train_and_score(features: DataFrame, out_dir: str, image_encoder: str, text_encoder: str) -> DataFrame:
    """Train five fold heads on the labelled train rows of ``features``, save them, and score its test rows with the
    heads as loaded. The encoders' names are kept with the heads.

    Writes the fitted ``model``, the AUC of each fold and epoch as ``history``, and ``predictions`` with a header row.
    """
    stage = RelevanceEnsemble(imageEncoder=image_encoder, textEncoder=text_encoder)
    fitted = stage.fit(folded_listings(features))
    fitted.history.write.mode("errorifexists").parquet(f"{out_dir}/history")
    fitted.save(f"{out_dir}/model")
    scored = RelevanceEnsembleModel.load(f"{out_dir}/model").transform(features.where("split = 'test'"))
    return read_predictions(features.sparkSession, write_predictions(scored, f"{out_dir}/predictions"))


def train_on_delivered_files(
    spark: SparkSession, tables_dir: str, image_encoder=None, text_encoder=None, names: tuple[str, str] = ("mean colour", "code points"),
    out_dir: str | None = None,
) -> DataFrame:
    """From raw labelled listing files and image files to saved fold heads and predictions for the delivered test rows.

    ``names`` are the encoders' names. See ``delivered_features`` and ``train_and_score`` for what is written under
    ``out_dir`` (default: a fresh folder under the checkpoint folder).
    """
    out_dir = (out_dir or scratch_path(spark, "delivered-training")).rstrip("/")
    return train_and_score(delivered_features(spark, tables_dir, out_dir, image_encoder, text_encoder), out_dir, *names)
