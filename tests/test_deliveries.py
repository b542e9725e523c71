"""Delivered listing files and the refresh of image vectors, against made-up files and direct computations."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from cardlens.plans import deliveries, listings
from cardlens.sources import photos as ph
from cardlens.sources.image_bytes import decode_image

# made-up deliveries: a byte order mark, CR LF, reordered and further columns, quotes, line breaks, a backslash
FILES = [
    ("file:///in/train_1.csv", b"\xef\xbb\xbflabel,card_identifier_id,id,title,description\r\n"
                               b"1,10,1,\" a \"\"b\"\", c\",\"x\r\ny\\\"\r\n1.0,10,1,NA,null\r\n,10,x,t,d\r\n"),
    ("file:///in/test_1.csv", b"id,title,seller_note,description,card_identifier_id\n2,t,n,,11\n3,t,n,d,\n2,t,n,,11"),
]


def test_delivered_files_become_one_listing_table(spark, tmp_path):
    spark.createDataFrame(FILES, "path string, content binary").write.parquet(str(tmp_path / "listing_files.parquet"))
    got = listings.import_listing_files(spark, str(tmp_path), str(tmp_path / "out"))
    rows = sorted((tuple(r) for r in got.collect()), key=repr)
    assert rows == sorted([
        (1, ' a "b", c', "x\r\ny\\", 10, 1.0, "train"), (1, None, None, 10, 1.0, "train"),
        (2, "t", None, 11, None, "test"), (2, "t", None, 11, None, "test"),
    ], key=repr)
    left_out = spark.read.parquet(str(tmp_path / "out" / "left_out"))
    assert {(r["path"], r["reason"]) for r in left_out.collect()} == {(FILES[0][0], "bad_id"), (FILES[1][0], "bad_card")}


def test_a_file_without_a_required_column_fails(spark, tmp_path):
    bad = [("file:///in/test_2.csv", b"id,title,description\n1,a,b\n")]
    spark.createDataFrame(bad, "path string, content binary").write.parquet(str(tmp_path / "listing_files.parquet"))
    with pytest.raises(Exception, match="lacks the column"):
        listings.import_listing_files(spark, str(tmp_path))


def drawn_image(jvm, width, height, kind):
    """A made-up picture of soft colours, as the JVM holds it."""
    image = jvm.java.awt.image.BufferedImage(width, height, kind)
    for x in range(width):
        for y in range(height):
            image.setRGB(x, y, ((60 + 5 * x) << 16 | (200 - 4 * y) << 8 | 90 + 2 * (x + y)) - (1 << 31))
    return image


def test_decoder_agrees_with_the_jvm(spark, tmp_path):
    jvm = spark.sparkContext._jvm
    folder, writers = tmp_path / "images", jvm.javax.imageio.ImageIO
    folder.mkdir()
    for i, (width, height, kind, progressive) in enumerate([(16, 16, 1, False), (33, 21, 1, False), (27, 35, 1, True), (19, 9, 10, False), (19, 9, 10, True)]):
        writer = writers.getImageWritersByFormatName("jpg").next()
        settings = writer.getDefaultWriteParam()
        settings.setProgressiveMode(1 if progressive else 0)
        file = jvm.java.io.File(str(folder / f"{i}.jpg"))
        stream = writers.createImageOutputStream(file)
        writer.setOutput(stream)
        writer.write(None, jvm.javax.imageio.IIOImage(drawn_image(jvm, width, height, kind), None, None), settings)
        stream.close()
    for i, kind in ((10, 1), (11, 6), (12, 10), (13, 12)):
        writers.write(drawn_image(jvm, 21, 14, kind), "png", jvm.java.io.File(str(folder / f"{i}.jpg")))
    files = {row["id"]: row for row in ph.read_image_folder(spark, str(folder)).collect()}
    assert len(files) == 9
    for i, row in files.items():
        image = decode_image((folder / f"{i}.jpg").read_bytes())
        want = ph.to_rgb_array(row["data"], row["height"], row["width"], row["n_channels"]).astype(int)
        got = image[:, :, :3].astype(int) if image.shape[2] > 1 else image.astype(int).repeat(3, axis=2)
        assert got.shape == want.shape
        # colour is stored at half size in JPEG files, and the two decoders blend it differently
        assert np.abs(got - want).max() <= (12 if i < 10 else 0) and np.abs(got.mean((0, 1)) - want.mean((0, 1))).max() < 0.5


def test_damaged_images_are_undecodable(spark, tmp_path):
    jvm = spark.sparkContext._jvm
    jvm.javax.imageio.ImageIO.write(drawn_image(jvm, 30, 30, 1), "jpg", jvm.java.io.File(str(tmp_path / "a.jpg")))
    whole = (tmp_path / "a.jpg").read_bytes()
    assert decode_image(whole) is not None
    for data in (b"", b"<html></html>", whole[:40], whole[: whole.index(b"\xff\xda") + 14], whole[:-200], b"\x89PNG\r\n\x1a\n", b"\xff\xd8\xff"):
        assert decode_image(data) is None


def test_image_files_become_vectors(spark, mid_dir, tmp_path):
    got = deliveries.embed_image_files(spark, mid_dir, size=24, out_dir=str(tmp_path)).collect()
    files = {row["path"]: row["content"] for row in pq.read_table(f"{mid_dir}/image_files.parquet").to_pylist()}
    assert {row["path"] for row in got} == {path for path in files if path.rsplit("/", 1)[1][:-4].isdigit()}
    for row in got:
        image = decode_image(files[row["path"]])
        status = "ok" if image is not None else "undecodable" if files[row["path"]] else "empty"
        assert (row["status"], row["height"], row["width"]) == (status, *(image.shape[:2] if image is not None else (None, None)))
        assert (row["emb"] is None) == (image is None)
        if image is not None and image.shape[0] == image.shape[1]:
            colour = image[:, :, :3].reshape(-1, min(image.shape[2], 3)).mean(axis=0) / 255
            assert np.allclose(row["emb"], (colour - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225], atol=0.03)
    failed = spark.read.parquet(str(tmp_path / "failed_files"))
    assert failed.count() == sum(row["status"] != "ok" for row in got)
