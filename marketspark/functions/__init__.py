"""Column-level helpers: text folding, time arithmetic and exact rounding."""

from marketspark.functions.numeric import half_up, safe_average
from marketspark.functions.text import fold, fold_literal, one_of, same_word
from marketspark.functions.time import (
    DEFAULT_AS_OF,
    calendar_days_between,
    effective_purchase_time,
    months_before,
    ts_literal,
)

__all__ = [
    "DEFAULT_AS_OF",
    "calendar_days_between",
    "effective_purchase_time",
    "fold",
    "fold_literal",
    "half_up",
    "months_before",
    "one_of",
    "safe_average",
    "same_word",
    "ts_literal",
]
