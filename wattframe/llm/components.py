"""Connected components of a large graph, by rounds of joins that each shorten its paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.llm.common import stored


def hung_on_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours (or only its larger ones, from both sides) to the least node around it.

    The least is found with partial sums in each task and joined back, so a
    node with very many neighbours is never gathered in one place.
    """
    sides = edges if not larger_only else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = sides.join(least, "a")
    if larger_only:
        tied = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = joined.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("e")).select("e.*")
    return tied.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (integer columns a and b): ``node`` and ``component``, the least node that it reaches.

    Nulls and edges from a node to itself are left out.  The number of rounds
    grows with the logarithm of the longest path.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state, before = stored(pairs, "edges"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
        state = stored(hung_on_least(hung_on_least(state, True), False), "edges")
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
