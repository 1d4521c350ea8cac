"""Sharing each entry's hours equally over the tokens of its multi-valued label cells.

A row whose cells hold a, b and c tokens becomes a*b*c rows, each carrying hours/(a*b*c);
tokens are not paired by position and repeats count. The generators are narrow: no
shuffle, and the rows never leave their partition.

Only the dimensions a result needs should be allocated: the shares of an unused
dimension add back to the whole, so leaving it out gives the same sums from fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghours.functions import split_labels


def allocate(log: DataFrame, dims: Sequence[str], hours: str = "hours", first: str | None = None) -> DataFrame:
    """One row per combination of one token from each of `dims`, hours shared equally.

    Column order is preserved; each dimension column is replaced by its token. first: name of a
    further column, true for one row of those in which an entry repeats a combination, so that
    entries can be counted without comparing them.
    """
    cols = log.columns
    tok = {d: f"__tokens_{d}" for d in dims}
    df = log.select(*cols, *[split_labels(d).alias(tok[d]) for d in dims])
    n = F.lit(1)
    for d in dims:
        n = n * F.size(tok[d])
    df = df.withColumn(hours, F.col(hours) / n)
    for d in dims:
        # explode_outer keeps one generator per dimension in the optimized plan; the
        # token arrays are never empty, so it gives the same rows as explode.
        if first is None:
            df = df.withColumn(d, F.explode_outer(tok[d]))
        else:
            df = df.drop(d).select("*", F.posexplode_outer(tok[d]).alias(f"__place_{d}", d))
    if first is None:
        return df.select(*cols)
    new = reduce(and_, [F.array_position(tok[d], F.col(d)) == F.col(f"__place_{d}") + 1 for d in dims])
    return df.select(*cols, new.alias(first))
