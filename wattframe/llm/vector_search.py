"""Find the rows with the highest inner products exactly, with Fagin's threshold algorithm.

Each block of rows has a list per dimension, sorted by that component.  A
query reads all lists from their better ends at once and scores every row that
it meets.  A row not met yet has no component beyond those last read, which
bounds its score.  Once that bound is below the k-th best score so far, no
other row can get in, and the rest of the block is left unread.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.llm.ranking import Found, ranked
from wattframe.llm.vectors import BATCH_BYTES, Block, against_all, inner_products, queries_of, visit_vectors, with_best

FIRST_READ = 64  # the part of each list that is read first; every further read is twice as long


def read_lists(rows: Block, lists: np.ndarray, own_id: int, query: np.ndarray, found: Found, k: int) -> Found:
    """The ``k`` best of what was found and of ``rows``; ``lists`` has their places per dimension in ascending order."""
    number = len(rows.ids)
    dimensions = np.flatnonzero(query[: lists.shape[1]])
    if not len(dimensions):  # all rows score 0, and any list has them all
        dimensions = np.array([0])
    weights = query[dimensions]
    met, depth, step = np.zeros(number, bool), 0, number // FIRST_READ + 1
    while depth < number:
        stop = min(number, depth + step)
        places = np.arange(depth, stop)[:, None]
        read = lists[np.where(weights > 0, number - 1 - places, places), dimensions]
        new = np.zeros(number, bool)
        new[read] = True
        found = with_best(found, rows.only(np.flatnonzero(new & ~met)), own_id, query, k)
        bound = inner_products(rows.vectors[read[-1], dimensions][None], weights)[0]
        if len(found.ids) == k and bound < found.scores[-1]:
            break
        met, depth, step = met | new, stop, 2 * step
    return found


def top_k(rows: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = 1024, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """For each row where ``is_query``, the ``k`` other rows with the highest scores: query_id, rank, ``key`` and score.

    A score is the inner product of two vectors whose components were
    multiplied by ``scale`` and rounded down.  Ranks start at 1; of equal
    scores the smaller key comes first.  With fewer other rows all are given.
    Rows take no part if their key or vector is null, or a component is null,
    not finite or 2^26 and more once it is scaled.  Vectors of unequal length
    compare as if zeros followed the shorter one.  A repeated row is a result
    each time; a repeated query is answered once.
    """

    def visit(queries: Block, block: Block, found: list[Found]) -> list[Found]:
        lists = np.argsort(block.vectors, axis=0)
        return [read_lists(block, lists, own_id, query, f, k) for own_id, query, f in zip(queries.ids, queries.vectors, found)]

    def answer(batch: pa.Table, candidates: DataFrame) -> DataFrame:
        nearest = ranked(visit_vectors(candidates, queries_of(batch, scale), scale, visit), k)
        return nearest.select("query_id", "rank", F.col("id").alias(key), "score")

    return against_all(rows, is_query, answer, {"key": key, "vector": vector}, "nearest", batch_bytes)
