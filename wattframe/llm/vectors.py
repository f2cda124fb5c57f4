"""Compare a set of query vectors with every row of a table of vectors.

The rows are read where they are stored.  The queries go to them, in batches
of bounded size that are broadcast one after another.  Components are scaled
and rounded down to whole numbers, so scores are exact and equal everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.llm.ranking import Found, best, both, stored_together, visited

BATCH_BYTES = 64 << 20  # of queries broadcast at once
TASK_PAIRS = 1 << 31  # of a query and a row that one task compares: about a minute
LARGEST = 1 << 26  # scores of up to 2,048 components below this fit 64 bits
EXACT = 1 << 53  # doubles add up whole numbers exactly below this


class Block(NamedTuple):
    """Some rows of a table, with their labels if any were asked for."""

    ids: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray | None = None

    def only(self, places: np.ndarray) -> Block:
        return Block(*(column[places] if column is not None else None for column in self))


def whole_vectors(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be scored, and those as a matrix of whole numbers, with zeros behind shorter ones.

    Null vectors cannot, nor those with a component that is null, not finite or at least LARGEST once it is scaled.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    usable = column.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[owner[~(np.abs(values) < LARGEST)]] = False
    matrix = np.zeros((len(sizes), max(1, sizes.max(initial=0))))
    matrix[owner, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return usable, matrix[usable]


def scorable(rows: pa.RecordBatch | pa.Table, scale: int) -> Block:
    """The rows whose vectors can be scored."""
    rows = rows.combine_chunks() if isinstance(rows, pa.Table) else rows
    vectors = rows.column("vector")
    vectors = pa.concat_arrays(vectors.chunks or [pa.array([], vectors.type)]) if isinstance(vectors, pa.ChunkedArray) else vectors
    usable, matrix = whole_vectors(vectors, scale)
    ids, labels = (rows.column(c).to_numpy()[usable] if c in rows.schema.names else None for c in ("id", "label"))
    return Block(ids, matrix, labels)


def queries_of(batch: pa.Table, scale: int) -> Block:
    """The queries that can be scored, ordered by id.  Of several with one id, the one with the smallest vector counts."""
    queries = scorable(batch, scale)
    order = np.argsort(queries.ids, kind="stable")
    if len(np.unique(queries.ids)) < len(order):
        order = np.lexsort((*queries.vectors.T[::-1], queries.ids))
        order = order[np.append(True, np.diff(queries.ids[order]) != 0)]
    return queries.only(order)


def inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Scores of ``rows`` for ``query``; what the shorter side lacks counts as zero."""
    width = min(rows.shape[1], len(query))
    return (rows[:, :width] @ query[:width].astype(rows.dtype, copy=False)).astype(np.int64)


def with_best(found: Found, rows: Block, own_id: int, query: np.ndarray, k: int) -> Found:
    """The ``k`` best of what was found and of ``rows``, but for those of the query's own id."""
    others = rows.ids != own_id
    return best(both(found, Found(inner_products(rows.vectors, query)[others], rows.ids[others])), k)


def visit_vectors(rows: DataFrame, queries: Block, scale: int, visit: Callable[[Block, Block, list[Found]], list[Found]]) -> DataFrame:
    """What ``visit`` finds for the ``queries`` in each task; it gets them, a block of rows, and what was found before."""
    context = rows.sparkSession.sparkContext
    asked, largest = context.broadcast(queries), np.abs(queries.vectors).max(initial=0)

    def visit_batch(batch: pa.RecordBatch, found: list[Found]) -> list[Found]:
        block = scorable(batch, scale)
        if block.vectors.shape[1] * largest * np.abs(block.vectors).max(initial=0) >= EXACT:
            block = block._replace(vectors=block.vectors.astype(np.int64))
        return visit(asked.value, block, found)

    return visited(rows, context.broadcast(queries.ids), visit_batch)


def vector_columns(rows: DataFrame, key: str, vector: str, label: str | None = None) -> DataFrame:
    """``id``, ``vector`` and ``label`` (as a hash) of the rows where none of them is null."""
    named = [F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"), *([F.col(label).alias("label")] if label else [])]
    rows = rows.select(*named).na.drop()
    return rows.withColumn("label", F.xxhash64("label")) if label else rows


def against_all(
    rows: DataFrame, is_query: Column, answer: Callable[[pa.Table, DataFrame], DataFrame], columns: dict[str, str], name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """``answer`` every batch of the rows where ``is_query`` from all rows; the answers to all, stored as ``name``.

    ``columns`` names the key, the vector and perhaps the label.  All queries with one id are in one batch.
    """
    queries, rows = vector_columns(rows.where(is_query), **columns), vector_columns(rows, **columns)
    number, longest = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    batches = 8 * number * max(longest or 1, 1) // batch_bytes + 1
    tasks = rows.count() * (number // batches + 1) // TASK_PAIRS + 1
    rows = rows.repartition(tasks) if tasks > rows.rdd.getNumPartitions() else rows

    def answers() -> Iterator[DataFrame]:
        for batch in range(batches):
            yield answer(queries.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch).toArrow(), rows)

    return stored_together(answers(), name)
