"""Stored embeddings: choosing usable vectors of one encoder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Encoders whose vectors the current heads consume, and the embedding width they produce.
CURRENT_IMAGE_ENCODER = "img-vit16-384-v2"
CURRENT_TEXT_ENCODER = "txt-mini12-256-v2"
EMBEDDING_WIDTH = 24


def is_usable(emb: str = "emb", width: int = EMBEDDING_WIDTH, require_finite: bool = False) -> Column:
    """A vector is usable when present and of the expected width (and, if asked, has only finite elements)."""
    ok = F.col(emb).isNotNull() & (F.size(emb) == width)
    if require_finite:
        ok = ok & ~has_non_finite(emb)
    return F.coalesce(ok, F.lit(False))


def has_non_finite(emb: str = "emb") -> Column:
    return F.exists(F.col(emb), lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def l2_norm(emb: str = "emb") -> Column:
    return F.sqrt(F.aggregate(F.col(emb), F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))


def usable_vectors(vectors: DataFrame, key: str, encoder: str, name: str, width: int = EMBEDDING_WIDTH,
                   require_finite: bool = False) -> DataFrame:
    """``key, <name>``: the usable vectors of one encoder, at most one per key (copies collapse)."""
    rows = vectors.where((F.col("encoder") == encoder) & is_usable("emb", width, require_finite))
    return rows.groupBy(key).agg(F.first("emb").alias(name))


def image_vectors(vectors: DataFrame, encoder: str = CURRENT_IMAGE_ENCODER, width: int = EMBEDDING_WIDTH) -> DataFrame:
    return usable_vectors(vectors, "id", encoder, "img_emb", width)


def text_vectors(vectors: DataFrame, encoder: str = CURRENT_TEXT_ENCODER, width: int = EMBEDDING_WIDTH) -> DataFrame:
    return usable_vectors(vectors, "card_identifier_id", encoder, "txt_emb", width)
