"""Column expressions shared by the jobs. All of them stay JVM-side and inside whole-stage code generation."""

from cardlens.functions.numeric import is_finite, sigmoid, softplus
from cardlens.functions.labels import auc_class, is_positive, is_valid_label

__all__ = [
    "auc_class",
    "is_finite",
    "is_positive",
    "is_valid_label",
    "sigmoid",
    "softplus",
]
