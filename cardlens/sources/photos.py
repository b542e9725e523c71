"""Decoded image files, as an image reader returns them: origin, size, channel count and interleaved pixel bytes.

Spark's own ``image`` source yields the same layout (OpenCV-style BGR bytes, a mode code, height -1 for a file it could
not decode), so ``read_image_folder`` turns a JPEG folder into this table and everything downstream is shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

# The folder the jobs read images from; files of the same id under other folders (re-encoded copies) are ignored.
PRIMARY_IMAGE_FOLDER = "file:///data/images/"


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder of ``{id}.jpg`` files with Spark's image source into the photo table layout."""
    raw = spark.read.format("image").option("dropInvalid", False).load(path)
    img = raw.select("image.*")
    return img.select(
        id_from_origin("origin").alias("id"),
        "origin",
        "height",
        "width",
        F.col("nChannels").alias("n_channels"),
        "mode",
        "data",
    )


def id_from_origin(origin: str = "origin") -> F.Column:
    """The integer file name before ``.jpg``; null when the name is not an integer."""
    return F.regexp_extract(F.col(origin), r"/(\d+)\.jpe?g$", 1).cast("long")


def folder_of(origin: str = "origin") -> F.Column:
    """Origin up to and including its last ``/``."""
    return F.regexp_extract(F.col(origin), r"^(.*/)", 1)


def primary_photos(photos: DataFrame, folder: str = PRIMARY_IMAGE_FOLDER) -> DataFrame:
    """Only the files directly under the folder the jobs read."""
    return photos.where(F.col("origin").startswith(folder) & (folder_of("origin") == folder))


def decodable_photos(photos: DataFrame) -> DataFrame:
    return photos.where(F.col("height") > 0)


def to_rgb_array(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Interleaved bytes to an RGB ``uint8[h, w, 3]``: BGR reversed, grey replicated, alpha dropped after reversing."""
    a = np.frombuffer(data, dtype=np.uint8)
    if channels == 1:
        a = a.reshape(height, width, 1)
        return np.repeat(a, 3, axis=2)
    a = a.reshape(height, width, channels)
    return np.ascontiguousarray(a[:, :, 2::-1])


@pandas_udf(BinaryType())
def rgb_bytes(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Column function: photo bytes to row-major RGB bytes (``height * width * 3``)."""
    for data, h, w, c in batches:
        out = [
            to_rgb_array(d, int(hh), int(ww), int(cc)).tobytes() if d is not None and hh > 0 else None
            for d, hh, ww, cc in zip(data, h, w, c)
        ]
        yield pd.Series(out, dtype=object)


def rgb_images(photos: DataFrame) -> DataFrame:
    """``id, height, width, rgb`` for every decodable photo."""
    from cardlens.session import spread_for_cpu

    ok = spread_for_cpu(decodable_photos(photos))
    return ok.select("id", "height", "width",
                     rgb_bytes(F.col("data"), F.col("height"), F.col("width"), F.col("n_channels")).alias("rgb"))


def undecodable_photos(photos: DataFrame) -> DataFrame:
    """The side output of image reading: files that could not be decoded, with their origin."""
    return photos.where(F.col("height") <= 0).select("id", "origin")
