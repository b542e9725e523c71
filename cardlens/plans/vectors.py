"""Jobs over stored embeddings: the feature table, vector audits, coverage, pooling and scoring with saved heads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.arrays import mean_pool as pool
from cardlens.operators import evaluation as ev
from cardlens.operators.model import mean_probability, score_with_heads
from cardlens.sources import heads as hw
from cardlens.sources import vectors as vec
from cardlens.sources.photos import decodable_photos, primary_photos
from cardlens.session import cut_lineage, scratch_path
from cardlens.sources.sinks import read_predictions, write_predictions
from cardlens.sources.tables import read_table

CARD = "card_identifier_id"


def features(listings: DataFrame, image_vectors: DataFrame, text_vectors: DataFrame,
             img_encoder: str = vec.CURRENT_IMAGE_ENCODER, txt_encoder: str = vec.CURRENT_TEXT_ENCODER) -> DataFrame:
    """Listing rows with their image vector and their card's text vector (null when no usable vector).

    Both lookups are left joins on a key; the card join meets one hot card on the listing side, which AQE splits.
    """
    rows = listings.where(F.col("id").isNotNull() & F.col(CARD).isNotNull())
    joined = rows.join(vec.image_vectors(image_vectors, img_encoder), "id", "left").join(
        vec.text_vectors(text_vectors, txt_encoder), CARD, "left"
    )
    return joined.withColumn("complete", F.col("img_emb").isNotNull() & F.col("txt_emb").isNotNull())


FEATURE_COLUMNS = ["id", CARD, "label", "split", "img_emb", "txt_emb", "complete"]


def build_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per listing row with an id and a card: keys, label, split, image and text vectors, and completeness.

    The table is written under ``out_dir`` (default: a fresh folder under the checkpoint folder), partitioned by
    split and tagged with both encoder ids, and returned as written, so later jobs reuse it instead of joining again.
    """
    listings = read_table(spark, tables_dir, "listings").select("id", CARD, "label", "split")
    out = features(listings, read_table(spark, tables_dir, "image_vectors"), read_table(spark, tables_dir, "text_vectors"))
    out_dir = (out_dir or scratch_path(spark, "features")).rstrip("/")
    path = write_feature_table(out.select(*FEATURE_COLUMNS), f"{out_dir}/features")
    return spark.read.parquet(path).select(*FEATURE_COLUMNS)


def write_feature_table(features_df: DataFrame, path: str, img_encoder: str = vec.CURRENT_IMAGE_ENCODER,
                        txt_encoder: str = vec.CURRENT_TEXT_ENCODER, mode: str = "errorifexists") -> str:
    """Persist a feature table tagged with the encoders its vectors came from, partitioned by split."""
    tagged = features_df.withColumn("img_encoder", F.lit(img_encoder)).withColumn("txt_encoder", F.lit(txt_encoder))
    tagged.write.mode(mode).partitionBy("split").parquet(path)
    return path


USABLE_VECTORS_SQL = """
WITH iv AS (SELECT id, MIN(emb) AS img_emb FROM image_vectors
            WHERE encoder = 'img-vit16-384-v2' AND emb IS NOT NULL AND len(emb) = 24 GROUP BY id),
tv AS (SELECT card_identifier_id, MIN(emb) AS txt_emb FROM text_vectors
       WHERE encoder = 'txt-mini12-256-v2' AND emb IS NOT NULL AND len(emb) = 24 GROUP BY card_identifier_id)
"""

BUILD_FEATURE_TABLE_SQL = USABLE_VECTORS_SQL + """
SELECT l.id, l.card_identifier_id, l.label, l.split, iv.img_emb, tv.txt_emb,
       iv.img_emb IS NOT NULL AND tv.txt_emb IS NOT NULL AS complete
FROM listings l LEFT JOIN iv ON l.id = iv.id LEFT JOIN tv ON l.card_identifier_id = tv.card_identifier_id
WHERE l.id IS NOT NULL AND l.card_identifier_id IS NOT NULL
"""


def embedding_width_audit(spark: SparkSession, tables_dir: str, width: int = vec.EMBEDDING_WIDTH) -> DataFrame:
    """Per (table, encoder): null, wrong-width and non-finite vectors, and the norm range of the valid ones."""
    def audit(name: str) -> DataFrame:
        t = read_table(spark, tables_dir, name).select("encoder", "emb")
        right = F.col("emb").isNotNull() & (F.size("emb") == width)
        bad = right & vec.has_non_finite("emb")
        valid = right & ~vec.has_non_finite("emb")
        return t.groupBy("encoder").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("emb").isNull(), 1)).alias("n_null"),
            F.count(F.when(F.col("emb").isNotNull() & (F.size("emb") != width), 1)).alias("n_wrong_width"),
            F.count(F.when(bad, 1)).alias("n_non_finite"),
            F.min(F.when(valid, vec.l2_norm("emb"))).alias("min_norm"),
            F.max(F.when(valid, vec.l2_norm("emb"))).alias("max_norm"),
        ).select(F.lit(name).alias("table_name"), "*")

    return audit("image_vectors").unionByName(audit("text_vectors"))


EMBEDDING_WIDTH_AUDIT_SQL = """
WITH a AS (SELECT 'image_vectors' AS table_name, encoder, emb FROM image_vectors
           UNION ALL SELECT 'text_vectors', encoder, emb FROM text_vectors),
b AS (SELECT *, emb IS NOT NULL AND len(emb) = 24 AS right_width,
             list_bool_or(list_transform(emb, lambda x: isnan(x) OR isinf(x))) AS nf FROM a)
SELECT table_name, encoder, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE emb IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE emb IS NOT NULL AND len(emb) <> 24) AS n_wrong_width,
       COUNT(*) FILTER (WHERE right_width AND nf) AS n_non_finite,
       MIN(sqrt(list_sum(list_transform(emb, lambda x: x::DOUBLE * x::DOUBLE)))) FILTER (WHERE right_width AND NOT nf)
         AS min_norm,
       MAX(sqrt(list_sum(list_transform(emb, lambda x: x::DOUBLE * x::DOUBLE)))) FILTER (WHERE right_width AND NOT nf)
         AS max_norm
FROM b GROUP BY table_name, encoder
"""


def encoder_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (modality, encoder) of the stored vectors: vectors, listed items or cards covered, and whether every saved
    head was trained on that encoder."""
    listings = read_table(spark, tables_dir, "listings").select("id", CARD)
    # the head table has a fixed size (folds x saves x parameters), so its distinct encoder pairs are a few strings
    pairs = read_table(spark, tables_dir, "head_weights").select("img_encoder", "txt_encoder").distinct().collect()
    head_encoders = {"imgs": {r["img_encoder"] for r in pairs}, "txts": {r["txt_encoder"] for r in pairs}}

    def side(modality: str, table: str, key: str, head_col: str) -> DataFrame:
        vectors = read_table(spark, tables_dir, table).select(key, "encoder")
        n_vectors = vectors.groupBy("encoder").agg(F.count(F.lit(1)).alias("n_vectors"))
        listed = listings.select(key).where(F.col(key).isNotNull()).distinct()
        covered = vectors.select("encoder", key).distinct().join(listed, key, "inner").groupBy("encoder").agg(
            F.count(F.lit(1)).alias("n_listed")
        )
        names = head_encoders[head_col]
        matches = F.lit(len(names) == 1) & F.col("encoder").isin(*names) if names else F.lit(False)
        return n_vectors.join(covered, "encoder", "left").select(
            F.lit(modality).alias("modality"), "encoder", "n_vectors",
            F.coalesce("n_listed", F.lit(0)).cast("long").alias("n_listed"), matches.alias("matches_heads"),
        )

    return side("image", "image_vectors", "id", "imgs").unionByName(side("text", "text_vectors", CARD, "txts"))


ENCODER_CONSISTENCY_CHECK_SQL = """
WITH img AS (
  SELECT 'image' AS modality, encoder, COUNT(*) AS n_vectors,
         (SELECT COUNT(DISTINCT v.id) FROM image_vectors v WHERE v.encoder = x.encoder
            AND v.id IN (SELECT id FROM listings WHERE id IS NOT NULL)) AS n_listed,
         (SELECT bool_and(img_encoder = x.encoder) FROM head_weights) AS matches_heads
  FROM image_vectors x GROUP BY encoder
), txt AS (
  SELECT 'text' AS modality, encoder, COUNT(*) AS n_vectors,
         (SELECT COUNT(DISTINCT v.card_identifier_id) FROM text_vectors v WHERE v.encoder = x.encoder
            AND v.card_identifier_id IN (SELECT card_identifier_id FROM listings
                                         WHERE card_identifier_id IS NOT NULL)) AS n_listed,
         (SELECT bool_and(txt_encoder = x.encoder) FROM head_weights) AS matches_heads
  FROM text_vectors x GROUP BY encoder
)
SELECT * FROM img UNION ALL SELECT * FROM txt
"""


def missing_text_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed cards without a usable current-encoder text vector, with their row count and why."""
    cards = (
        read_table(spark, tables_dir, "listings")
        .where(F.col(CARD).isNotNull())
        .groupBy(CARD)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    current = F.col("encoder") == vec.CURRENT_TEXT_ENCODER
    usable = current & vec.is_usable("emb", require_finite=True)
    status = read_table(spark, tables_dir, "text_vectors").groupBy(CARD).agg(
        F.max(usable).alias("usable"),
        F.max(current & ~usable).alias("bad_current"),
        F.max(~current).alias("other"),
    )
    joined = cards.join(status, CARD, "left").where(~F.coalesce("usable", F.lit(False)))
    reason = (
        F.when(F.coalesce("bad_current", F.lit(False)), "bad_vector")
        .when(F.coalesce("other", F.lit(False)), "old_encoder_only")
        .otherwise("none")
    )
    return joined.select(CARD, "n_rows", reason.alias("reason"))


MISSING_TEXT_VECTORS_SQL = """
WITH c AS (SELECT card_identifier_id, COUNT(*) AS n_rows FROM listings WHERE card_identifier_id IS NOT NULL GROUP BY ALL),
s AS (SELECT card_identifier_id,
             bool_or(encoder = 'txt-mini12-256-v2' AND len(emb) = 24
                     AND NOT list_bool_or(list_transform(emb, lambda x: isnan(x) OR isinf(x)))) AS usable,
             bool_or(encoder <> 'txt-mini12-256-v2') AS other
      FROM text_vectors GROUP BY ALL)
SELECT c.card_identifier_id, c.n_rows,
       CASE WHEN s.card_identifier_id IS NULL THEN 'none'
            WHEN (SELECT COUNT(*) FROM text_vectors t WHERE t.card_identifier_id = c.card_identifier_id
                  AND t.encoder = 'txt-mini12-256-v2') > 0 THEN 'bad_vector'
            WHEN s.other THEN 'old_encoder_only' ELSE 'none' END AS reason
FROM c LEFT JOIN s ON c.card_identifier_id = s.card_identifier_id
WHERE NOT COALESCE(s.usable, false)
"""


def feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: listing rows, and how many have a decodable image, an image vector, a card text vector, side
    features, and both vectors. Each lookup is reduced to a distinct key set before the join."""
    rows = read_table(spark, tables_dir, "listings").where(F.col("id").isNotNull()).select("id", CARD, "split")
    photos = decodable_photos(primary_photos(read_table(spark, tables_dir, "photos"))).select("id").distinct()
    img = vec.image_vectors(read_table(spark, tables_dir, "image_vectors")).select("id")
    txt = vec.text_vectors(read_table(spark, tables_dir, "text_vectors")).select(CARD)
    side = read_table(spark, tables_dir, "side_features").select("id").distinct()
    flagged = (
        rows.join(photos.withColumn("_photo", F.lit(1)), "id", "left")
        .join(img.withColumn("_img", F.lit(1)), "id", "left")
        .join(side.withColumn("_side", F.lit(1)), "id", "left")
        .join(txt.withColumn("_txt", F.lit(1)), CARD, "left")
    )
    return flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("_photo").alias("with_image"),
        F.count("_img").alias("with_img_vec"),
        F.count("_txt").alias("with_txt_vec"),
        F.count("_side").alias("with_side"),
        F.count(F.when(F.col("_img").isNotNull() & F.col("_txt").isNotNull(), 1)).alias("complete"),
    )


FEATURE_COVERAGE_SQL = USABLE_VECTORS_SQL + """
, ph AS (SELECT DISTINCT id FROM photos WHERE origin LIKE 'file:///data/images/%' AND height > 0)
, sf AS (SELECT DISTINCT id FROM side_features)
SELECT l.split, COUNT(*) AS n_rows, COUNT(ph.id) AS with_image, COUNT(iv.id) AS with_img_vec,
       COUNT(tv.card_identifier_id) AS with_txt_vec, COUNT(sf.id) AS with_side,
       COUNT(*) FILTER (WHERE iv.id IS NOT NULL AND tv.card_identifier_id IS NOT NULL) AS complete
FROM listings l LEFT JOIN ph ON l.id = ph.id LEFT JOIN iv ON l.id = iv.id LEFT JOIN sf ON l.id = sf.id
LEFT JOIN tv ON l.card_identifier_id = tv.card_identifier_id
WHERE l.id IS NOT NULL GROUP BY l.split
"""

# Stand-in token states cut from a text vector: tokens of this width, and how many of them.
POOL_TOKEN_WIDTH = 4
POOL_TOKENS = 6


def mean_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pooling over unmasked tokens, shown on token states cut from each card's current text vector.

    Token ``j`` is elements ``4j..4j+3`` of the vector; the first ``card_identifier_id mod 7`` tokens are unmasked.
    """
    t = vec.text_vectors(read_table(spark, tables_dir, "text_vectors"))
    states = F.transform(
        F.sequence(F.lit(0), F.lit(POOL_TOKENS - 1)),
        lambda j: F.slice("txt_emb", j * POOL_TOKEN_WIDTH + 1, POOL_TOKEN_WIDTH),
    )
    m = F.pmod(F.col(CARD), F.lit(7)).cast("int")
    mask = F.transform(F.sequence(F.lit(0), F.lit(POOL_TOKENS - 1)), lambda j: F.when(j < m, 1).otherwise(0))
    return t.select(CARD, F.least(m, F.lit(POOL_TOKENS)).alias("n_unmasked"), pool(states, mask).alias("pooled"))


MEAN_POOL_SQL = """
WITH t AS (SELECT card_identifier_id, MIN(emb) AS e FROM text_vectors
           WHERE encoder = 'txt-mini12-256-v2' AND emb IS NOT NULL AND len(emb) = 24 GROUP BY ALL)
SELECT card_identifier_id, LEAST(card_identifier_id % 7, 6)::INTEGER AS n_unmasked,
       list_transform(range(4), lambda d: (
         list_sum(list_transform(range(6), lambda j: CASE WHEN j < card_identifier_id % 7
                                                     THEN e[j * 4 + d + 1]::DOUBLE ELSE 0.0 END))
         / GREATEST(LEAST(card_identifier_id % 7, 6), 1e-9))::FLOAT) AS pooled
FROM t
"""


def chosen_heads(spark: SparkSession, tables_dir: str, folds=(0, 1, 2, 3, 4),
                 img_encoder: str = vec.CURRENT_IMAGE_ENCODER, txt_encoder: str = vec.CURRENT_TEXT_ENCODER,
                 model_path: str | None = None):
    """Each fold's best saved head, validated (parameters, shapes, encoders) and brought to the driver as arrays.

    ``model_path`` names a model table that training wrote; without it the folder's ``head_weights`` are used.
    """
    saved = spark.read.parquet(model_path) if model_path else read_table(spark, tables_dir, "head_weights")
    rows = hw.fetch_heads(hw.best_heads(saved))
    hw.validate_heads(rows, list(folds), img_encoder=img_encoder, txt_encoder=txt_encoder)
    return hw.heads_from_rows(rows, list(folds))


def head_auc_on_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of each fold's saved head over every labelled training item that has both vectors."""
    listings = read_table(spark, tables_dir, "listings").select("id", CARD, "label", "split")
    items = ev.evaluation_items(listings)
    feats = (
        items.join(vec.image_vectors(read_table(spark, tables_dir, "image_vectors")), "id", "inner")
        .join(vec.text_vectors(read_table(spark, tables_dir, "text_vectors")), CARD, "inner")
    )
    heads = chosen_heads(spark, tables_dir)
    folds = [h.fold for h in heads]
    # the model runs once: its narrow output is materialised before the count and AUC branches read it
    scored = cut_lineage(score_with_heads(feats, heads).select(
        "id", "label", F.posexplode("z").alias("_i", "logit")
    ).withColumn("fold", F.element_at(F.array(*[F.lit(f) for f in folds]), F.col("_i") + 1)).drop("_i"))
    counts = scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("n_pos"),
    )
    return counts.join(ev.exact_auc(scored, ["fold"]), "fold").select("fold", "n_items", "n_pos", "auc")


HEADS_SQL = """
sv AS (SELECT fold, epoch, MAX(auc) AS auc FROM head_weights GROUP BY fold, epoch),
c AS (SELECT fold, epoch FROM (SELECT fold, epoch, ROW_NUMBER() OVER (PARTITION BY fold ORDER BY auc DESC, epoch) AS rn
                               FROM sv) WHERE rn = 1),
h AS (SELECT w.fold,
        MAX(weights) FILTER (WHERE param = 'gate.weight')::DOUBLE[] AS wg,
        MAX(weights) FILTER (WHERE param = 'gate.bias')::DOUBLE[] AS bg,
        MAX(weights) FILTER (WHERE param = 'head.0.weight')::DOUBLE[] AS w1,
        MAX(weights) FILTER (WHERE param = 'head.0.bias')::DOUBLE[] AS b1,
        MAX(weights) FILTER (WHERE param = 'head.3.weight')::DOUBLE[] AS w2,
        MAX(weights) FILTER (WHERE param = 'head.3.bias')::DOUBLE[] AS b2
      FROM head_weights w JOIN c ON w.fold = c.fold AND w.epoch = c.epoch GROUP BY w.fold),
g AS (SELECT x.*, h.fold, h.w1, h.b1, h.w2, h.b2,
        list_transform(range(24), lambda r: 1.0 / (1.0 + exp(-(list_dot_product(list_slice(h.wg, r * 24 + 1, r * 24 + 24),
                                                                                 x.t) + h.bg[r + 1])))) AS g
      FROM x, h),
xi AS (SELECT *, list_concat(list_transform(range(24), lambda r: v[r + 1] * (1.0 + g[r + 1])), t) AS xin FROM g),
zs AS (SELECT *, list_dot_product(w2, list_transform(range(256), lambda k:
         greatest(list_dot_product(list_slice(w1, k * 48 + 1, k * 48 + 48), xin) + b1[k + 1], 0.0))) + b2[1] AS z
       FROM xi)
"""

HEAD_AUC_ON_TRAIN_SQL = """
WITH items AS (
  SELECT id, MIN(card_identifier_id) AS card_identifier_id, MIN(label) AS label
  FROM (SELECT DISTINCT id, card_identifier_id, label FROM listings
        WHERE split = 'train' AND card_identifier_id IS NOT NULL AND label IN (0.0, 1.0))
  GROUP BY id HAVING COUNT(*) = 1),
iv AS (SELECT id, MIN(emb)::DOUBLE[] AS v FROM image_vectors
       WHERE encoder = 'img-vit16-384-v2' AND emb IS NOT NULL AND len(emb) = 24 GROUP BY id),
tv AS (SELECT card_identifier_id, MIN(emb)::DOUBLE[] AS t FROM text_vectors
       WHERE encoder = 'txt-mini12-256-v2' AND emb IS NOT NULL AND len(emb) = 24 GROUP BY card_identifier_id),
x AS (SELECT i.id, i.label, iv.v, tv.t FROM items i JOIN iv ON i.id = iv.id
      JOIN tv ON i.card_identifier_id = tv.card_identifier_id),
""" + HEADS_SQL + """
, wins AS (SELECT p.fold, SUM(CASE WHEN p.z > n.z THEN 1.0 WHEN p.z = n.z THEN 0.5 ELSE 0.0 END) AS w
           FROM zs p JOIN zs n ON p.fold = n.fold WHERE p.label = 1 AND n.label = 0 GROUP BY p.fold)
SELECT zs.fold, COUNT(*) AS n_items, COUNT(*) FILTER (WHERE label = 1) AS n_pos,
       CASE WHEN COUNT(*) FILTER (WHERE label = 1) > 0 AND COUNT(*) FILTER (WHERE label = 0) > 0
            THEN MAX(wins.w) / (COUNT(*) FILTER (WHERE label = 1) * COUNT(*) FILTER (WHERE label = 0)) END AS auc
FROM zs LEFT JOIN wins ON zs.fold = wins.fold GROUP BY zs.fold
"""


def scorable_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test listing row (repeats kept) with its usable image and card text vectors, null when absent."""
    listings = read_table(spark, tables_dir, "listings").where(F.col("split") == "test").select("id", CARD)
    return listings.join(vec.image_vectors(read_table(spark, tables_dir, "image_vectors")), "id", "left").join(
        vec.text_vectors(read_table(spark, tables_dir, "text_vectors")), CARD, "left"
    )


def predict_test_relevance(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           model_path: str | None = None) -> DataFrame:
    """Every test listing row scored by each fold's best head; ``y_pred`` is the mean of the fold probabilities,
    null when a vector is missing.

    The heads come from ``model_path``, a model table that training wrote, or else from the folder's ``head_weights``.
    They are validated first (folds, shapes, encoder ids). Under ``out_dir`` (default: a fresh folder under the
    checkpoint folder) the predictions are written as delimited files with a header row, and the test rows without
    vectors as ``rows_without_vectors``. Returns the predictions as written.
    """
    heads = chosen_heads(spark, tables_dir, model_path=model_path)
    rows = cut_lineage(scorable_test_rows(spark, tables_dir))
    out_dir = (out_dir or scratch_path(spark, "predictions")).rstrip("/")
    missing = rows.where(F.col("img_emb").isNull() | F.col("txt_emb").isNull()).select(
        "id", CARD, F.col("img_emb").isNull().alias("no_image_vector"), F.col("txt_emb").isNull().alias("no_text_vector")
    )
    missing.write.mode("errorifexists").parquet(f"{out_dir}/rows_without_vectors")
    scored = score_with_heads(rows, heads).select("id", mean_probability("z").alias("y_pred"))
    return read_predictions(spark, write_predictions(scored, f"{out_dir}/predictions"))


def unscorable_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test listing rows that cannot be scored, with which vector is missing."""
    f = scorable_test_rows(spark, tables_dir)
    return f.where(F.col("img_emb").isNull() | F.col("txt_emb").isNull()).select(
        "id", CARD, F.col("img_emb").isNull().alias("no_image_vector"), F.col("txt_emb").isNull().alias("no_text_vector")
    )


PREDICT_TEST_RELEVANCE_SQL = """
WITH l AS (SELECT id, card_identifier_id, ROW_NUMBER() OVER () AS rid FROM listings WHERE split = 'test'),
iv AS (SELECT id, MIN(emb)::DOUBLE[] AS v FROM image_vectors
       WHERE encoder = 'img-vit16-384-v2' AND emb IS NOT NULL AND len(emb) = 24 GROUP BY id),
tv AS (SELECT card_identifier_id, MIN(emb)::DOUBLE[] AS t FROM text_vectors
       WHERE encoder = 'txt-mini12-256-v2' AND emb IS NOT NULL AND len(emb) = 24 GROUP BY card_identifier_id),
x AS (SELECT l.rid, l.id, iv.v, tv.t FROM l JOIN iv ON l.id = iv.id JOIN tv ON l.card_identifier_id = tv.card_identifier_id),
""" + HEADS_SQL + """
, p AS (SELECT rid, AVG(CASE WHEN z >= 0 THEN 1.0 / (1.0 + exp(-z)) ELSE exp(z) / (1.0 + exp(z)) END) AS y_pred
        FROM zs GROUP BY rid)
SELECT l.id, p.y_pred FROM l LEFT JOIN p ON l.rid = p.rid
"""
