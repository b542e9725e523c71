"""Saved gate-and-head weights: choosing each fold's best save and checking it before use."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Embedding widths and hidden units of the relevance head the saved weights describe.
IMG_DIM = 24
TXT_DIM = 24
HIDDEN = 256


def head_shapes(d_img: int = IMG_DIM, d_txt: int = TXT_DIM, hidden: int = HIDDEN) -> dict[str, list[int]]:
    """Parameter names and shapes of the gated head (row-major weights)."""
    return {
        "gate.weight": [d_img, d_txt],
        "gate.bias": [d_img],
        "head.0.weight": [hidden, d_img + d_txt],
        "head.0.bias": [hidden],
        "head.3.weight": [1, hidden],
        "head.3.bias": [1],
    }


def weights_match_shape() -> F.Column:
    return F.size("weights") == F.aggregate("shape", F.lit(1).cast("long"), lambda acc, x: acc * x)


def chosen_saves(head_weights: DataFrame) -> DataFrame:
    """Per fold, the save (epoch) with the highest AUC, the earliest epoch on ties: ``fold, epoch, auc``."""
    saves = head_weights.groupBy("fold", "epoch").agg(F.max("auc").alias("auc"))
    best = saves.groupBy("fold").agg(F.max(F.struct(F.col("auc"), (-F.col("epoch")).alias("ne"))).alias("_b"))
    return best.select("fold", (-F.col("_b.ne")).cast("int").alias("epoch"), F.col("_b.auc").alias("auc"))


def best_heads(head_weights: DataFrame) -> DataFrame:
    """The parameter rows of each fold's chosen save."""
    chosen = chosen_saves(head_weights).select("fold", "epoch")
    return head_weights.join(F.broadcast(chosen), ["fold", "epoch"], "inner")


def fetch_heads(heads: DataFrame) -> list[dict]:
    """Bring chosen head rows to the driver in one Arrow transfer; the table is bounded by folds x parameters."""
    cols = ["fold", "epoch", "param", "shape", "weights", "img_encoder", "txt_encoder"]
    return heads.select(*cols).toArrow().to_pylist()


def validate_heads(
    rows: list[dict],
    folds: list[int],
    shapes: dict[str, list[int]] | None = None,
    img_encoder: str | None = None,
    txt_encoder: str | None = None,
) -> None:
    """Fail, naming the fold, when a requested fold has no save, a parameter is missing, repeated or mis-shaped,
    or the head was trained on other encoders."""
    shapes = shapes or head_shapes()
    by_fold: dict[int, list[dict]] = {}
    for r in rows:
        by_fold.setdefault(int(r["fold"]), []).append(r)
    for f in folds:
        if f not in by_fold:
            raise ValueError(f"fold {f}: no saved head")
        params = by_fold[f]
        names = [p["param"] for p in params]
        if len(set(names)) != len(names) or set(names) != set(shapes):
            raise ValueError(f"fold {f}: expected parameters {sorted(shapes)}, found {sorted(names)}")
        for p in params:
            want = shapes[p["param"]]
            n = int(np.prod(p["shape"])) if p["shape"] else 0
            if list(p["shape"]) != list(want) or len(p["weights"]) != n:
                raise ValueError(
                    f"fold {f}: parameter {p['param']} has shape {list(p['shape'])} and {len(p['weights'])} values, "
                    f"expected {want}"
                )
        imgs = {p["img_encoder"] for p in params}
        txts = {p["txt_encoder"] for p in params}
        if img_encoder is not None and imgs != {img_encoder}:
            raise ValueError(f"fold {f}: head trained on image encoder(s) {sorted(imgs)}, not {img_encoder}")
        if txt_encoder is not None and txts != {txt_encoder}:
            raise ValueError(f"fold {f}: head trained on text encoder(s) {sorted(txts)}, not {txt_encoder}")


@dataclass
class Head:
    """One fold's head as NumPy arrays, small enough to broadcast (about 19k floats)."""

    fold: int
    gate_w: np.ndarray
    gate_b: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    def as_dict(self) -> dict[str, np.ndarray]:
        return {
            "gate.weight": self.gate_w, "gate.bias": self.gate_b, "head.0.weight": self.w1,
            "head.0.bias": self.b1, "head.3.weight": self.w2, "head.3.bias": self.b2,
        }


def heads_from_rows(rows: list[dict], folds: list[int] | None = None) -> list["Head"]:
    """Arrays of each fold's head from fetched rows, in fold order."""
    by_fold: dict[int, dict[str, np.ndarray]] = {}
    for r in rows:
        f = int(r["fold"])
        if folds is not None and f not in folds:
            continue
        arr = np.asarray(r["weights"], dtype=np.float64).reshape([int(x) for x in r["shape"]])
        by_fold.setdefault(f, {})[r["param"]] = arr
    return [
        Head(f, p["gate.weight"], p["gate.bias"], p["head.0.weight"], p["head.0.bias"], p["head.3.weight"],
             p["head.3.bias"])
        for f, p in sorted(by_fold.items())
    ]
