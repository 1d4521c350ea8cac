"""Joins against lookup tables.

Spark picks the way by the measured size in bytes: a side below its broadcast threshold is
sent to every executor, a larger one is shuffled and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a table to a lookup table that has each key once, so that no row is repeated."""
    return big.join(small, on, how)
