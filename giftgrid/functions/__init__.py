"""Column expressions shared by all analyses."""

from giftgrid.functions.numeric import (
    MONEY,
    avg_money,
    money,
    pct,
    ratio,
    round_double,
)
from giftgrid.functions.text import standardise
from giftgrid.functions.calendar import duration_days, month_key

__all__ = [
    "MONEY",
    "avg_money",
    "money",
    "pct",
    "ratio",
    "round_double",
    "standardise",
    "duration_days",
    "month_key",
]
