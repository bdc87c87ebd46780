"""Column expressions shared by the operators."""

from tablelearn.functions.keyed import keyed_part, keyed_uniform
from tablelearn.functions.scoring import all_flags, binary_label, clamp, logistic_score

__all__ = ["keyed_uniform", "keyed_part", "binary_label", "all_flags", "clamp", "logistic_score"]
