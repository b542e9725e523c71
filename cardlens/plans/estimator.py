"""Training and prediction as Spark ML stages, for use in a ``Pipeline`` and for keeping a fitted ensemble on disk."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from cardlens.operators.model import mean_probability, score_with_heads
from cardlens.operators.training import FitParams, fit_heads, history_table, model_table
from cardlens.plans.training import HEAD_LR, IMAGE_SIZE, MAX_LEN
from cardlens.sources import vectors as vec
from cardlens.sources.heads import Head, fetch_heads, head_shapes, heads_from_rows, validate_heads


class _Columns(Params):
    """Column names and encoder names that the estimator and its model share."""

    imageCol = Param(Params._dummy(), "imageCol", "column of image vectors", TypeConverters.toString)
    textCol = Param(Params._dummy(), "textCol", "column of text vectors", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "column for the mean probability of the fold heads", TypeConverters.toString)
    imageEncoder = Param(Params._dummy(), "imageEncoder", "encoder that the image vectors come from", TypeConverters.toString)
    textEncoder = Param(Params._dummy(), "textEncoder", "encoder that the text vectors come from", TypeConverters.toString)

    def _set_column_defaults(self) -> None:
        self._setDefault(
            imageCol="img_emb", textCol="txt_emb", predictionCol="y_pred",
            imageEncoder=vec.CURRENT_IMAGE_ENCODER, textEncoder=vec.CURRENT_TEXT_ENCODER,
        )


class RelevanceEnsemble(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Cross-validates one relevance head per value of ``fold`` and keeps each one's best epoch.

    The input has id, card_identifier_id, fold, label (0 or 1) and both vector columns; rows without a vector are left
    out.
    """

    epochs = Param(Params._dummy(), "epochs", "passes over the training rows", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "step size of the optimiser", TypeConverters.toFloat)
    pairLambda = Param(Params._dummy(), "pairLambda", "weight of the ranking loss within cards", TypeConverters.toFloat)
    workers = Param(Params._dummy(), "workers", "tasks that train one head side by side", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of first weights, order and dropout", TypeConverters.toInt)

    @keyword_only
    def __init__(self, **params):
        super().__init__()
        base = FitParams()
        self._set_column_defaults()
        self._setDefault(epochs=base.epochs, learningRate=HEAD_LR, pairLambda=base.pair_lambda, workers=base.workers, seed=base.seed)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> RelevanceEnsembleModel:
        value = self.getOrDefault
        rows = dataset.withColumnsRenamed({value("imageCol"): "img_emb", value("textCol"): "txt_emb"})
        settings = FitParams(
            epochs=value("epochs"), lr=value("learningRate"), pair_lambda=value("pairLambda"), workers=value("workers"), seed=value("seed")
        )
        result = fit_heads(rows.where("img_emb is not null and txt_emb is not null"), settings)
        table = model_table(dataset.sparkSession, result, value("imageEncoder"), value("textEncoder"), IMAGE_SIZE, MAX_LEN)
        return self._copyValues(RelevanceEnsembleModel(table, history_table(dataset.sparkSession, result)))


class RelevanceEnsembleModel(Model, _Columns, MLReadable, MLWritable):
    """Adds the mean probability of all fold heads, null where a vector is missing.

    ``table`` is the model table. ``history`` has each fold's loss and AUC by epoch; it isn't saved with the model.
    """

    def __init__(self, table: DataFrame | None = None, history: DataFrame | None = None):
        super().__init__()
        self._set_column_defaults()
        self.table, self.history = table, history

    def heads(self) -> list[Head]:
        """The heads by fold, after a check of their parameters, shapes and encoders."""
        rows = fetch_heads(self.table)
        shapes = {row["param"]: list(row["shape"]) for row in rows}
        d_img, d_txt = shapes["gate.weight"]
        validate_heads(
            rows, sorted({row["fold"] for row in rows}), head_shapes(d_img, d_txt, shapes["head.0.bias"][0]),
            self.getOrDefault("imageEncoder"), self.getOrDefault("textEncoder"),
        )
        return heads_from_rows(rows)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = score_with_heads(dataset, self.heads(), self.getOrDefault("imageCol"), self.getOrDefault("textCol"), out="_logits")
        return scored.withColumn(self.getOrDefault("predictionCol"), mean_probability("_logits")).drop("_logits")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: RelevanceEnsembleModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.table.write.parquet(f"{path}/heads")


class _ModelReader(MLReader):
    def __init__(self, cls: type):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> RelevanceEnsembleModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession, f"{self.cls.__module__}.{self.cls.__name__}")
        model = self.cls(SparkSession.active().read.parquet(f"{path}/heads"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
