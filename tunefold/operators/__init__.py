"""Reusable DataFrame operators: deduplication, running totals, shares, lookups and top-k."""

from tunefold.operators.dedup import latest_per_key
from tunefold.operators.joins import left_lookup
from tunefold.operators.running import running_total

__all__ = [
    "latest_per_key",
    "left_lookup",
    "running_total",
]
