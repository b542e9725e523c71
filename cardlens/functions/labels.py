"""Label columns: the float target, the pair class and the AUC class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_label(c="label") -> Column:
    """True only for a label of exactly 0.0 or 1.0; null and anything else are invalid (never null)."""
    c = _col(c)
    return F.coalesce(c.isin(0.0, 1.0), F.lit(False))


def is_positive(y="y") -> Column:
    """Pair class: a soft label above one half counts as positive. Null stays null."""
    return _col(y) > 0.5


def auc_class(y="y") -> Column:
    """AUC class: the label truncated toward zero to an integer. Null stays null."""
    y = _col(y)
    return F.when(y.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(y >= 0, F.floor(y)).otherwise(F.ceil(y)).cast("int")
    )
