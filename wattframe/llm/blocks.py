"""Ask a corpus-wide table of counts from within blocks of documents.

Texts hold more distinct n-grams than any machine can.  A block of documents
only needs those that it holds itself.  So each block sends its distinct keys
once, with its own counts, to the tasks that add them up; these answer each
block with the totals of just its keys.  What a task holds depends on the size
of a block or bucket, not on the corpus, and a key that is everywhere costs
one entry a block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
QUESTIONS = "bucket int, block int, keys binary, counts binary"
ANSWERS = "block int, bucket int, totals binary"


def in_blocks(docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES, **more) -> tuple[DataFrame, int]:
    """``doc``, ``body`` (null as empty), ``block`` and ``more`` columns, dealt out by block; and the number of blocks."""
    body = F.coalesce(F.col(text), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(body).cast("bigint"))).first()[0] or 0
    number = size // block_bytes + 1
    rows = docs.select(F.col(key).alias("doc"), body.alias("body"), F.pmod(F.xxhash64(key), F.lit(number)).cast("int").alias("block"), *[c.alias(n) for n, c in more.items()])
    return rows.repartition("block"), number


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their lowest bytes side by side and so on; before that comes the size of these."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys begin among sorted ``keys``, and where the last one's end."""
    lows = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
    return np.append(np.searchsorted(keys, lows), len(keys))


def questions(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """A row a bucket with the block's sorted distinct keys that belong there and its own counts of them."""
    edges = bucket_edges(keys, buckets)
    steps = lambda own: np.diff(own, prepend=np.uint64(0))  # smaller than the keys, so they compress better
    own = [b for b in range(buckets) if edges[b] < edges[b + 1]]
    return pa.table({
        "bucket": pa.array(own, pa.int32()),
        "block": pa.array([block] * len(own), pa.int32()),
        "keys": pa.array([packed(steps(keys[edges[b] : edges[b + 1]])) for b in own], pa.binary()),
        "counts": pa.array([packed(counts[edges[b] : edges[b + 1]]) for b in own], pa.binary()),
    })


def add_up(rows: pa.Table) -> pa.Table:
    """The totals over all blocks of one bucket's keys, for each block in the order in which it asked."""
    keys = [np.cumsum(unpacked(k), dtype=np.uint64) for k in rows["keys"].to_pylist()]
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, np.concatenate([unpacked(c) for c in rows["counts"].to_pylist()])).astype(np.int64)
    parts = np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"block": rows["block"], "bucket": rows["bucket"], "totals": pa.array([packed(p) for p in parts], pa.binary())})


def corpus_totals(blocks: DataFrame, counted: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], buckets: int) -> DataFrame:
    """Answers for every block; ``counted`` gives a block's sorted distinct keys and its own counts of them."""

    def ask(rows: pa.Table) -> pa.Table:
        return questions(rows["block"][0].as_py(), *counted(rows), buckets)

    return blocks.groupBy("block").applyInArrow(ask, QUESTIONS).groupBy("bucket").applyInArrow(add_up, ANSWERS)


def answered(answers: pa.Table) -> np.ndarray:
    """A block's totals, in the order of its sorted keys."""
    order = np.argsort(answers["bucket"].to_numpy())
    parts = answers["totals"].to_pylist()
    return np.concatenate([unpacked(parts[i]).view(np.int64) for i in order]) if parts else np.empty(0, np.int64)
