"""Restarts in the batch log and the audit of saved heads, on small made-up logs."""

from datetime import datetime, timedelta, timezone

from cardlens.plans import training_logs as tl
from cardlens.sources.heads import head_shapes

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_a_restart_still_behind_supersedes_the_later_steps(spark, tmp_path):
    # five steps, then a restart that has logged two steps so far; another epoch without a restart
    log = [(0, step, step, 1.0) for step in range(5)] + [(0, 0, 10, 3.0), (0, 1, 11, 5.0)]
    log += [(1, step, 20 + step, 2.0) for step in range(3)]
    rows = [(1, 0, epoch, step, 32, loss, START + timedelta(minutes=minute)) for epoch, step, minute, loss in log]
    schema = "run_id long, fold int, epoch int, step int, n_rows int, loss double, logged_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "fit_steps.parquet"))
    got = {r["epoch"]: (r["n_steps"], r["n_rows"], r["loss"], r["restarted"])
           for r in tl.resume_training_log(spark, str(tmp_path)).collect()}
    assert got == {0: (2, 64, 4.0, True), 1: (3, 96, 2.0, False)}


def test_audit_accepts_other_widths_and_further_parameters(spark, tmp_path):
    def save(fold, params):
        return [(fold, name, 1, 0.8, shape, [0.0] * size, "i", "t", 8, 8) for name, shape, size in params]

    narrow = [(name, [2] * len(shape), 2 ** len(shape)) for name, shape in head_shapes().items()]
    rows = save(0, narrow + [("extra", [3], 1)]) + save(1, narrow[:-1]) + save(2, narrow[:-1] + [(narrow[-1][0], [2], 1)])
    schema = ("fold int, param string, epoch int, auc double, shape array<int>, weights array<float>, "
              "img_encoder string, txt_encoder string, image_size int, max_len int")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "head_weights.parquet"))
    got = {r["fold"]: r["complete"] for r in tl.checkpoint_audit(spark, str(tmp_path)).collect()}
    assert got == {0: True, 1: False, 2: False}
