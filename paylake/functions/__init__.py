"""Column expressions shared by the operators; all are built-in Spark functions."""

from paylake.functions.money import exact_sum, nan_to_null
from paylake.functions.rules import FRAUD_THRESHOLD, FRAUD_TYPES, fraud_flag_col, label_hit_col, rule_hit_col
from paylake.functions.text import default_stop_words, strip_ws, token_array
from paylake.functions.timefmt import parse_event_ts

__all__ = [
    "FRAUD_THRESHOLD",
    "FRAUD_TYPES",
    "default_stop_words",
    "exact_sum",
    "fraud_flag_col",
    "label_hit_col",
    "nan_to_null",
    "parse_event_ts",
    "rule_hit_col",
    "strip_ws",
    "token_array",
]
