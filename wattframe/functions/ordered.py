"""Ordered look-backs that survive a hot key.

A window partitioned only by a key sends every row of that key to one task;
with one key holding a large share of the rows that task becomes the whole
job.  These helpers split each key into ordered buckets (a range of the
order column), run the window inside each (key, bucket), and carry the last
value of earlier buckets in from a per-bucket summary, which is small: one
row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def last_non_null_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    bucket: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the last non-null ``value`` among earlier rows of the same keys.

    "Earlier" is by ``order_col``, which must be unique within the keys.
    ``bucket`` must not decrease with ``order_col`` (for example the order
    column divided by a width).  Null keys never match earlier rows.
    """
    b = "_bucket"
    data = df.withColumn(b, bucket).withColumn("_val", value)
    inner = Window.partitionBy(*_cols(keys), F.col(b)).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    data = data.withColumn("_within", F.last("_val", ignorenulls=True).over(inner))
    summary = data.groupBy(*keys, b).agg(
        F.max_by("_val", F.when(F.col("_val").isNotNull(), F.col(order_col))).alias("_last")
    )
    across = Window.partitionBy(*_cols(keys)).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, b, F.last("_last", ignorenulls=True).over(across).alias("_carry"))
    out = data.join(carry, [*keys, b], "left")
    return out.withColumn(out_col, F.coalesce("_within", "_carry")).drop("_within", "_carry", "_val", b)


def previous_row_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: ``order_col`` of the previous row of the same keys (null for the first).

    ``order_col`` must be unique within the keys (deduplicate first).
    """
    return last_non_null_before(df, keys, order_col, F.col(order_col), bucket, out_col)
