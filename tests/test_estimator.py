"""The training estimator and its model: a saved ensemble scores the same after loading."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from cardlens.plans.estimator import RelevanceEnsemble, RelevanceEnsembleModel


def test_a_saved_ensemble_scores_the_same_after_loading(spark, tmp_path):
    # made-up vectors with a linear rule; one row lacks a vector
    rng = np.random.default_rng(4)
    v, t = rng.normal(size=(400, 5)), rng.normal(size=(400, 3))
    rows = [(i, i // 3, i // 3 % 2, float(v[i, 0] + t[i, 1] > 0), v[i].tolist() if i else None, t[i].tolist()) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, card_identifier_id long, fold int, label double, v array<float>, txt_emb array<float>")
    stage = RelevanceEnsemble(imageCol="v", predictionCol="p", epochs=2, workers=2, imageEncoder="mine")
    stage.save(str(tmp_path / "stage"))
    assert RelevanceEnsemble.load(str(tmp_path / "stage")).getOrDefault("imageCol") == "v"
    fitted = Pipeline(stages=[stage]).fit(df)
    want = {row["id"]: row["p"] for row in fitted.transform(df).collect()}
    assert want[0] is None and all(0 <= want[i] <= 1 for i in range(1, 400))
    assert np.mean([(want[i] > 0.5) == rows[i][3] for i in range(1, 400)]) > 0.85
    fitted.save(str(tmp_path / "pipeline"))
    fitted.stages[0].save(str(tmp_path / "model"))
    for model in (PipelineModel.load(str(tmp_path / "pipeline")), RelevanceEnsembleModel.load(str(tmp_path / "model"))):
        assert {row["id"]: row["p"] for row in model.transform(df).collect()} == want
    with pytest.raises(ValueError, match="encoder"):
        model.copy({model.imageEncoder: "another"}).transform(df)
