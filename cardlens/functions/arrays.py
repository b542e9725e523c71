"""Array expressions over embeddings and token states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_pool(states: Column, mask: Column, eps: float = 1e-9) -> Column:
    """``sum_j mask_j * state_j / max(sum_j mask_j, eps)`` as a float vector; all tokens masked gives zeros.

    ``states`` is ``array<array<float>>`` (tokens x width) and ``mask`` an ``array<int>`` of 0/1 per token. Masked
    tokens are left out, so not even a NaN of theirs reaches the result. No length normalisation.
    """
    width = F.size(F.element_at(states, 1))
    denom = F.greatest(F.aggregate(mask, F.lit(0.0), lambda a, m: a + m), F.lit(eps))
    pairs = F.arrays_zip(states.alias("s"), mask.alias("m"))
    pooled = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda d: F.aggregate(
            pairs, F.lit(0.0), lambda a, p: a + F.when(p["m"] != 0, p["m"] * p["s"][d].cast("double")).otherwise(0.0)
        ) / denom,
    )
    return pooled.cast("array<float>")
