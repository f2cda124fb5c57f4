"""Mine hard negatives: for an anchor and each of its positives, the best rows of other labels that score almost as high.

A positive's score is the upper limit of its window of negatives.  An anchor's
limits cut the scores into slots that do not overlap.  Every task keeps the
best few rows of each slot, however many windows cover it.  The slots' rows in
descending order, from a positive's own slot on, begin with the best rows of
its window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.llm.common import stored
from wattframe.llm.ranking import Found, both, ranked
from wattframe.llm.vectors import BATCH_BYTES, Block, against_all, inner_products, queries_of, visit_vectors, with_best


def best_of_slots(found: Found, limits: np.ndarray, k: int) -> Found:
    """The ``k`` best rows of each slot; slot i ends with the i-th of the ascending ``limits``."""
    order = np.lexsort((found.ids, -found.scores))
    slots = -np.searchsorted(limits, found.scores[order])
    kept = order[np.arange(len(order)) - np.searchsorted(slots, slots) < k]
    return Found(found.scores[kept], found.ids[kept])


def positives(anchors: Block, rows: DataFrame, k: int, scale: int) -> DataFrame:
    """Each anchor's ``k`` best other rows of its label: anchor_id, positive_id, positive_score."""

    def visit(anchors: Block, block: Block, found: list[Found]) -> list[Found]:
        members = {label: block.only(block.labels == label) for label in np.unique(block.labels)}
        return [with_best(f, members[label], own_id, query, k) if label in members else f for own_id, query, label, f in zip(*anchors, found)]

    merged = ranked(visit_vectors(rows, anchors, scale, visit), k)
    return merged.select(F.col("query_id").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))


def slot_rows(anchors: Block, limits: list[np.ndarray], rows: DataFrame, percent: int, k: int, scale: int) -> DataFrame:
    """Each anchor's best rows of other labels per task and slot: anchor_id, negative_id, negative_score."""
    asked = rows.sparkSession.sparkContext.broadcast(limits)

    def visit(anchors: Block, block: Block, found: list[Found]) -> list[Found]:
        out = []
        for query, label, own_limits, f in zip(anchors.vectors, anchors.labels, asked.value, found):
            if len(own_limits):
                scores = inner_products(block.vectors, query)
                near = (100 * scores >= percent * own_limits.min()) & (scores <= own_limits[-1]) & (block.labels != label)
                f = best_of_slots(both(f, Found(scores[near], block.ids[near])), own_limits, k)
            out.append(f)
        return out

    return visit_vectors(rows, anchors, scale, visit).toDF("anchor_id", "negative_id", "negative_score")


def windows(pairs: DataFrame, negatives: DataFrame, percent: int, k: int) -> DataFrame:
    """The first ``k`` rows of every positive's window, from the best rows of each slot.

    Slots are numbered from the highest limit down.
    """
    limits = pairs.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("limits"))
    slot = F.size(F.filter("limits", lambda limit: limit >= F.col("negative_score")))
    ranked = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("negative_score"), "negative_id")
    best = negatives.join(limits, "anchor_id").withColumn("slot", slot).withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k)
    descending = F.array_sort(F.collect_list(F.struct("slot", "place", "negative_id", "negative_score")))
    slots = best.groupBy("anchor_id").agg(descending.alias("slots"))
    first = F.slice(F.filter("slots", lambda n: n["negative_score"] <= F.col("positive_score")), 1, k)
    window = F.filter(first, lambda n: 100 * n["negative_score"] >= percent * F.col("positive_score"))
    found = pairs.join(slots, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("place", "n"))
    return found.select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "n.negative_id", "positive_score", "n.negative_score")


def mine(
    rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, percent: int = 80,
    key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256, batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Hard negatives of the rows where ``is_anchor``: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    A row's score is its inner product with the anchor, with components
    multiplied by ``scale`` and rounded down.  Higher scores come first, then
    smaller keys.  An anchor's positives are its first ``n_positives`` other
    rows of the same label.  Each has the first ``n_negatives`` rows of other
    labels that score no more than it, and at least ``percent`` % of it; ranks start at 1.  A positive without such rows has none.
    Rows without key, label or vector take no part, nor those with a component
    that is null, not finite or 2^26 and more once it is scaled.  A repeated
    row counts each time, a repeated anchor once.
    """

    def answer(batch: pa.Table, candidates: DataFrame) -> DataFrame:
        anchors = queries_of(batch, scale)
        pairs = stored(positives(anchors, candidates, n_positives, scale), "positives")
        scored = pairs.select("anchor_id", "positive_score").distinct().toArrow().sort_by([("anchor_id", "ascending"), ("positive_score", "ascending")])
        edges = np.searchsorted(scored["anchor_id"].to_numpy(), anchors.ids, "right")
        limits = np.split(scored["positive_score"].to_numpy(), edges)[:-1]
        return windows(pairs, slot_rows(anchors, limits, candidates, percent, n_negatives, scale), percent, n_negatives)

    return against_all(rows, is_anchor, answer, {"key": key, "vector": vector, "label": label}, "hard-negatives", batch_bytes)
