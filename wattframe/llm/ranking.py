"""Find the best rows of a large table for many queries: each task keeps the best of its blocks, then these are merged."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattframe.session import scratch_path


class Found(NamedTuple):
    """Rows found for a query."""

    scores: np.ndarray
    ids: np.ndarray


NOTHING = Found(np.empty(0, np.int64), np.empty(0, np.int64))


def best(found: Found, k: int) -> Found:
    """The ``k`` highest scores in order; of equal ones the smaller id comes first."""
    scores, ids = found
    likely = np.arange(len(scores))
    if len(scores) > k:
        likely = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    order = likely[np.lexsort((ids[likely], -scores[likely]))][:k]
    return Found(scores[order], ids[order])


def both(a: Found, b: Found) -> Found:
    return Found(np.append(a.scores, b.scores), np.append(a.ids, b.ids))


def visited(rows: DataFrame, query_ids: Broadcast, visit: Callable[[pa.RecordBatch, list[Found]], list[Found]]) -> DataFrame:
    """What every query found in each task: query_id, id and score.

    ``visit`` gets a block of rows and what each query has found in the task so far, and returns that with the block's rows.
    """

    def search(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = query_ids.value
        found = [NOTHING] * len(queries)
        for block in blocks:
            found = visit(block, found)
        if found:
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(queries, [len(f.ids) for f in found]),
                "id": np.concatenate([f.ids for f in found]),
                "score": np.concatenate([f.scores for f in found]),
            })

    return rows.mapInArrow(search, "query_id bigint, id bigint, score bigint")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all that each query found, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def stored_together(parts: Iterable[DataFrame], name: str) -> DataFrame:
    """Tables with the same columns, each written when its turn comes, as one table in the shared checkpoint folder."""
    path = None
    for part in parts:
        path = path or scratch_path(part.sparkSession, name)
        part.write.mode("append").parquet(path)
    return part.sparkSession.read.schema(part.schema).parquet(path)
