"""Streams stopped and started again: further files, replayed batches and neighbouring folders."""

from datetime import datetime, timedelta, timezone

from cardlens.plans.side_features import side_features_current
from cardlens.streaming import jobs
from cardlens.streaming.io import BATCH_COL, change_log_writer

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
FEATURES_SCHEMA = "id long, ocr_density float, white_ratio float, edge_density float, aspect float, computed_at timestamp"
EPOCHS_SCHEMA = "run_id long, fold int, epoch int, train_loss double, val_auc double, logged_at timestamp"


def _features(*rows):
    return [(i, value, 0.5, None, float("nan"), START + timedelta(days=day)) for i, value, day in rows]


def _rows(df):
    return sorted(map(repr, df.collect()))


def _append(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(path))


# first file; second file with a newer, a late, a conflicting and a repeated computation
FIRST = _features((1, 0.25, 1), (2, 0.25, 5), (3, 0.25, 1), (4, 0.25, 1))
SECOND = _features((1, 0.75, 2), (2, 0.75, 1), (3, 0.75, 1), (4, 0.25, 1))


def test_feature_stream_resumes_from_its_checkpoint(spark, tmp_path):
    table, out, ckpt = tmp_path / "side_features.parquet", str(tmp_path / "out"), str(tmp_path / "ckpt")
    _append(spark, _features((99, 0.1, 1)), FEATURES_SCHEMA, f"{table}_old")
    for rows in (FIRST, SECOND):
        _append(spark, rows, FEATURES_SCHEMA, table)
        got = jobs.stream_side_features_upsert(spark, str(tmp_path), out, ckpt)
        assert _rows(got) == _rows(side_features_current(spark, str(tmp_path)).drop("n_versions"))
    before = _rows(got)
    assert {r["id"]: r["ocr_density"] for r in got.collect()} == {1: 0.75, 2: 0.25, 3: None, 4: 0.25}
    assert _rows(jobs.stream_side_features_upsert(spark, str(tmp_path), out, ckpt)) == before
    # a batch written again after a failure replaces its first attempt
    log = spark.read.parquet(out)
    last = log.where(f"{BATCH_COL} = 1").drop(BATCH_COL).collect()
    schema = log.drop(BATCH_COL).schema
    change_log_writer(out)(spark.createDataFrame(last, schema), 1)
    assert _rows(jobs.stream_side_features_upsert(spark, str(tmp_path), out, ckpt)) == before


def test_fit_progress_resumes_with_a_restarted_epoch(spark, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    log = [(0, 0.7, 0), (1, 0.9, 1), (2, None, 2)]
    again = [(1, 0.6, 3), (2, 0.7, 4)]
    for rows, want in ((log, (2, 1, 0.9, 0)), (again, (2, 0, 0.7, 2))):
        rows = [(1, 0, epoch, 1.0, auc, START + timedelta(hours=hour)) for epoch, auc, hour in rows]
        _append(spark, rows, EPOCHS_SCHEMA, tmp_path / "fit_epochs.parquet")
        got = jobs.stream_fit_progress(spark, str(tmp_path), out, ckpt).collect()
        assert [(r["last_epoch"], r["best_epoch"], r["best_auc"], r["n_relogged"]) for r in got] == [want]


def test_current_features_merge_in_any_order_and_on_replay(spark, tmp_path):
    for name, rows in (("a", FIRST), ("b", SECOND), ("both", FIRST + SECOND)):
        _append(spark, rows, FEATURES_SCHEMA, tmp_path / name / "side_features.parquet")
    want = _rows(side_features_current(spark, str(tmp_path / "both")))
    for order in ("ab", "ba", "abba"):
        current = None
        for step, name in enumerate(order):
            out = f"{tmp_path}/{order}-{step}"
            got = side_features_current(spark, str(tmp_path / name), current, out)
            current = f"{out}/current"
        assert _rows(got) == want
