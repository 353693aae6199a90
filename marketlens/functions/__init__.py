"""Column expressions shared by the operators: keys, dates, exact ratios, text."""

from marketlens.functions.dates import hours_between, month_start
from marketlens.functions.keys import NULL_KEY_PART, surrogate_key
from marketlens.functions.numeric import exact_mean, exact_ratio, growth, to_money

__all__ = [
    "NULL_KEY_PART", "exact_mean", "exact_ratio", "growth", "hours_between",
    "month_start", "surrogate_key", "to_money",
]
