"""Global ranking without gathering rows into one task.

`rank_by` sorts with a range-partitioned distributed sort, then numbers the rows with
zipWithIndex, which counts each partition and adds the counts of the partitions before
it. Both passes read the same shuffle output, so the numbering is consistent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T


def rank_by(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number in `order` (ties must already be broken by `order`)."""
    ordered = df.orderBy(*order)
    schema = T.StructType([*ordered.schema.fields, T.StructField(name, T.IntegerType(), False)])
    numbered = ordered.rdd.zipWithIndex().map(lambda pair: (*pair[0], int(pair[1]) + 1))
    return df.sparkSession.createDataFrame(numbered, schema)
