"""Size-checked broadcasts.

A broadcast is only safe for a side whose size is known to be small.  These
helpers measure the side first and fall back to a shuffled join beyond the
limit, so a dimension that grows with the data never overloads the driver or
the executors' memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds of a broadcast side: rows, and bytes of their values written out as JSON.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 << 20


def broadcast_if_small(side: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Return ``side`` with a broadcast hint when its rows and their bytes stay within the bounds.

    The check reads at most ``max_rows`` rows and keeps nothing, so repeated
    runs of a job leave no cached tables behind.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in side.columns]))).cast("bigint"))
    rows, size = side.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
    return F.broadcast(side) if rows <= max_rows and (size or 0) <= max_bytes else side


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    Parsing JSON is CPU-bound; a table stored in a few large row groups would
    otherwise parse on a few cores.  Large inputs already split into many
    partitions and pass through untouched, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def fence(df: DataFrame) -> DataFrame:
    """Keep later filters from being pushed below the expressions that built ``df``'s columns.

    Catalyst pushes a filter through a projection by substituting the
    projected expressions into the predicate; for an expensive parse that
    means evaluating it again for every reference.  Filters on a generator's
    output stay above the generator, so one-row ``inline`` is a cheap fence.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
