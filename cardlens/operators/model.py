"""The gated relevance head, applied to embedding tables.

For an image vector ``v`` and a text vector ``t``: ``g = sigmoid(Wg t + bg)`` scales the image vector by ``1 + g``
(between 1 and 2, no shift), ``x = [v (1 + g); t]``, and ``z = w2 . relu(W1 x + b1) + b2`` with 256 hidden units.

Scoring runs as an Arrow-batched pandas UDF: each batch is a few matrix products in NumPy. The heads are tiny (about
19k numbers per fold), so they travel as one broadcast variable and never grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cardlens.functions import sigmoid
from cardlens.session import one_blas_thread_per_task
from cardlens.sources.heads import Head


# Rows that are scored together, so that their hidden units fit a core's cache.
BLOCK_ROWS = 512


def _sigmoid_np(x: np.ndarray) -> np.ndarray:
    e = np.exp(-np.abs(x))
    return np.where(x >= 0, 1.0 / (1.0 + e), e / (1.0 + e))


def head_logits(v: np.ndarray, t: np.ndarray, head: dict[str, np.ndarray]) -> np.ndarray:
    """Logits of a batch: ``v`` is [B, d_img], ``t`` is [B, d_txt]; returns [B]."""
    out = np.empty(len(v))
    for rows in (slice(start, start + BLOCK_ROWS) for start in range(0, len(v), BLOCK_ROWS)):
        g = _sigmoid_np(t[rows] @ head["gate.weight"].T + head["gate.bias"])
        x = np.concatenate([v[rows] * (1.0 + g), t[rows]], axis=1)
        h = x @ head["head.0.weight"].T
        h += head["head.0.bias"]
        np.maximum(h, 0.0, out=h)
        out[rows] = (h @ head["head.3.weight"].T)[:, 0] + head["head.3.bias"][0]
    return out


def _stack(col: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray]:
    ok = col.map(lambda a: a is not None and len(a) == width).to_numpy(dtype=bool)
    out = np.zeros((len(col), width), dtype=np.float64)
    if ok.any():
        out[ok] = np.stack(col[ok].to_numpy()).astype(np.float64)
    return out, ok


def score_with_heads(df: DataFrame, heads: Sequence[Head], img_col: str = "img_emb", txt_col: str = "txt_emb",
                     out: str = "z") -> DataFrame:
    """Add ``out``: an array with one logit per head (in the order of ``heads``); null when a vector is missing."""
    spark = df.sparkSession
    one_blas_thread_per_task(spark)
    params = [h.as_dict() for h in heads]
    d_img = params[0]["gate.weight"].shape[0]
    d_txt = params[0]["gate.weight"].shape[1]
    bc = spark.sparkContext.broadcast(params)

    @pandas_udf("array<double>")
    def logits(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hs = bc.value
        for img, txt in batches:
            v, ok_v = _stack(img, d_img)
            t, ok_t = _stack(txt, d_txt)
            ok = ok_v & ok_t
            z = np.stack([head_logits(v[ok], t[ok], h) for h in hs], axis=1) if ok.any() else np.zeros((0, len(hs)))
            res = [None] * len(img)
            for i, row in zip(np.flatnonzero(ok), z):
                res[i] = row.tolist()
            yield pd.Series(res, dtype=object)

    return df.withColumn(out, logits(F.col(img_col), F.col(txt_col)))


def mean_probability(z: str = "z") -> Column:
    """Unweighted mean of ``sigmoid`` over an array of logits (probabilities are averaged, not logits)."""
    probs = F.transform(F.col(z), lambda x: sigmoid(x))
    return F.aggregate(probs, F.lit(0.0), lambda a, x: a + x) / F.size(probs)
