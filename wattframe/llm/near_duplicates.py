"""Join documents whose word shingles have a Jaccard similarity over a threshold, without missing a link.

Two such documents share one of the few rarest shingles of each, which brings
them into one cluster.  Within a cluster a T-occurrence search finds, for every
document, those that occur in enough of its shingles' inverted lists: short
lists are merged, and what is left is looked up in the long ones (DivideSkip).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.llm.blocks import BLOCK_BYTES, answered, corpus_totals, in_blocks
from wattframe.llm.byte_hashes import gather, joined_hashes, mixed, pieces, shingle_hashes, texts_of, word_hashes
from wattframe.llm.common import broadcast_up_to, stored
from wattframe.llm.components import components

COUNTED = ~np.uint64((1 << 24) - 1)  # bits by which shingles are counted; the counts only order them
BLOCK = 1_000_000  # shingles searched in one task
ANCHORS = 32
LONG_LISTS = 0.0085  # weight of the logarithm in DivideSkip's number of long lists


def shingled(batch: pa.RecordBatch | pa.Table, n: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Ranges of the batch's rows with their texts' shingles and how many each has."""
    data, offsets = texts_of(batch.column("body"))
    for start, stop in pieces(offsets):
        own = offsets[start : stop + 1]
        yield slice(start, stop), *shingle_hashes(*word_hashes(data[own[0] : own[-1]], own - own[0]), n)


def block_shingles(rows: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    found = [(shingles, sizes) for _, shingles, sizes in shingled(rows, n)]
    return np.concatenate([s for s, _ in found]), np.concatenate([k for _, k in found])


def profiles(texts: DataFrame, n: int, percent: int, block_bytes: int) -> DataFrame:
    """Per document the size of its shingle set, a 128-bit digest of the set, and keys that similar documents share.

    Put shingles in one order for all documents, those of the fewest documents
    first.  Each of two similar sets misses at most ``100 - percent`` % of its
    own shingles in the other, so among one more than that of its first ones
    there is one that both have.  Only those that other documents have too are
    kept, each with the two size classes in which a similar set can be.
    """
    blocks, number = in_blocks(texts, "doc", "body", block_bytes)
    size_class = 1.001 * np.log(100 / percent)

    def counted(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(block_shingles(rows, n)[0] & COUNTED, return_counts=True)

    def profile(rows: pa.Table, answers: pa.Table) -> pa.Table:
        shingles, sizes = block_shingles(rows, n)
        documents = answered(answers)[np.unique(shingles & COUNTED, return_inverse=True)[1]]
        owner, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        order = np.lexsort((shingles, documents, owner))
        first = np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)
        rare = order[(np.arange(len(shingles)) - np.repeat(starts, sizes) < np.repeat(first, sizes)) & (documents[order] > 1)]
        classes = (np.log(np.maximum(sizes, 1)) / size_class).astype(np.uint64)[owner[rare]]
        keys = np.stack([joined_hashes(shingles[rare], classes), joined_hashes(shingles[rare], classes + np.uint64(1))], axis=1).ravel()
        sums = np.append(np.uint64(0), np.cumsum(shingles))
        others = np.append(np.uint64(0), np.cumsum(mixed(shingles)))
        return pa.table({
            "doc": rows["doc"],
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest_a": (sums[starts + sizes] - sums[starts]).view(np.int64),
            "digest_b": (others[starts + sizes] - others[starts]).view(np.int64),
            "rare": pa.ListArray.from_arrays(pa.array(np.append(0, 2 * np.cumsum(np.bincount(owner[rare], minlength=len(sizes)))), pa.int32()), keys.view(np.int64)),
        })

    schema = "doc bigint, n_shingles bigint, digest_a bigint, digest_b bigint, rare array<bigint>"
    answers = corpus_totals(blocks, counted, buckets=2 * number)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(profile, schema)


def shingle_sets(texts: DataFrame, n: int) -> DataFrame:
    """Each document's shingles as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shingles, sizes in shingled(batch, n):
                sets = [s.tobytes() for s in np.split(shingles, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_pydict({"doc": batch.column("doc")[rows], "shingles": pa.array(sets, pa.binary())})

    return texts.mapInArrow(pack, "doc bigint, shingles binary")


def similar_documents(sets: list[np.ndarray], queries: np.ndarray, percent: int) -> np.ndarray:
    """Label sets so that those linked through a query have the same label.

    For a query with s shingles, a similar set lies in at least ``percent`` % of
    their s lists.  Of these lists the L longest are set aside and the others
    merged; what occurs there often enough, counting L more, is looked up in
    the long lists by binary search.  Sets that are known to be linked with the
    query are not looked up again, so a group of near copies costs one search each.
    """
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((owner, tokens))
    postings = owner[order]
    entries = tokens[order] * len(sets) + postings  # ascending: a list's entries stand together, by set
    starts = np.searchsorted(tokens[order], np.arange(tokens.max(initial=-1) + 2))
    set_starts = np.append(0, np.cumsum(sizes))
    label = np.arange(len(sets))
    for q in queries:
        own = tokens[set_starts[q] : set_starts[q + 1]]
        if not len(own):
            continue
        need = -(-len(own) * percent // 100)
        lengths = starts[own + 1] - starts[own]
        own = own[np.argsort(lengths, kind="stable")]
        long = min(need - 1, int(need / (LONG_LISTS * np.log2(lengths.max() + 1) + 1)))
        short, aside = own[: len(own) - long], own[len(own) - long :]
        found, times = np.unique(gather(postings, starts, short), return_counts=True)
        likely = (times >= need - long) & (label[found] != label[q])
        found, times = found[likely], times[likely]
        if not len(found):
            continue
        probes = aside * len(sets) + found[:, None]
        at = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
        times = times + (entries[at] == probes).sum(axis=1)
        linked = found[100 * times >= percent * (len(own) + sizes[found] - times)]
        if len(linked):
            label[np.isin(label, label[linked])] = label[q]
    return label


def search(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the similar documents of each group (bin, block, part) of ``rows``."""

    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc", ignore_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        label = similar_documents(sets, np.flatnonzero(group["query"]), percent)
        _, first, of = np.unique(label, return_index=True, return_inverse=True)
        docs = group["doc"].to_numpy()
        return pd.DataFrame({"a": docs, "b": docs[first[of]]})[docs != docs[first[of]]]

    return rows.groupBy("bin", "block", "part").applyInPandas(links, "a bigint, b bigint")


def search_across(large: DataFrame, links: DataFrame, percent: int, block: int) -> DataFrame:
    """Add the links between the blocks of clusters that are too large for one task.

    First a few documents of each cluster are searched for in all its blocks,
    which ties a large group of near copies together.  Then every document
    outside its cluster's largest component is.  A missing link between two
    components has an end outside the largest one, so none is lost.
    """
    for leftovers in (False, True):
        if leftovers:
            known = large.join(components(links).withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
            sizes = known.groupBy("bin", "component").count().groupBy("bin").agg(F.max(F.struct("count", "component")).alias("largest"))
            queries = known.join(sizes, "bin").where("component != largest.component")
        else:
            queries = large.where(F.pmod(F.xxhash64("doc"), F.greatest(F.lit(1), (F.col("documents") / ANCHORS).cast("bigint"))) == 0)
        parts = queries.groupBy("bin").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("parts"))
        queries = queries.join(parts, "bin").withColumn("part", F.pmod(F.xxhash64("doc"), "parts").cast("int"))
        asked = queries.select("doc", "shingles", "bin", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "part", F.lit(True).alias("query"))
        there = large.join(parts, "bin").select("doc", "shingles", "bin", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("query"))
        links = stored(links.union(search(asked.union(there), percent)), "links")
    return links


def clusters(profile: DataFrame, block: int) -> DataFrame:
    """Documents that share a rare shingle with another, directly or through others, and the group each is searched in.

    Small clusters are put together, some ``block`` shingles in a group; a
    cluster of more shingles is divided into blocks.
    """
    tokens = profile.select("doc", F.explode("rare").alias("token"))
    shared = stored(tokens.groupBy("token").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-shingles")
    near = tokens.join(broadcast_up_to(shared), "token").select(F.col("doc").alias("a"), F.col("first").alias("b")).distinct()
    found = stored(components(near).withColumnRenamed("node", "doc").join(profile.select("doc", "n_shingles"), "doc"), "clusters")
    total = found.agg(F.sum("n_shingles")).first()[0] or 0
    sizes = found.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"), F.count("*").alias("documents"))
    small = F.col("blocks") == 1
    return found.join(sizes, "component").select(
        "doc", "n_shingles", "blocks", "documents",
        F.when(small, F.pmod(F.xxhash64("component"), F.lit(total // block + 1))).otherwise(F.col("component")).alias("bin"),
        F.when(small, -1).otherwise(F.pmod(F.xxhash64("doc"), "blocks")).cast("int").alias("block"),
    )


def link_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80, block: int = BLOCK, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every row of ``docs``: ``key``, n_shingles and component_id, the smallest key that it reaches through links.

    Two documents link when their sets of distinct ``n``-word shingles share at
    least ``percent`` % of their union.  Words are what stands between ASCII
    white space, with A-Z lowered.  A text of fewer words has one shingle, of
    all its words; null and empty texts have none and link with nothing.
    ``key`` is a unique integer; rows without one are left out.  Documents with
    equal sets are searched once, through the first of them.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("body")).where("doc is not null")
    profile = stored(profiles(texts, n, percent, block_bytes), "profiles")
    digest = ["n_shingles", "digest_a", "digest_b"]
    equal = stored(profile.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc").alias("first")), "equal-sets")
    firsts = profile.join(broadcast_up_to(equal.select(F.col("first").alias("doc"))), "doc", "left_semi")
    members = stored(clusters(firsts, block), "members")

    def with_sets(some: DataFrame) -> DataFrame:
        some = stored(some, "searched")
        return shingle_sets(texts.join(broadcast_up_to(some.select("doc")), "doc", "left_semi"), n).join(broadcast_up_to(some), "doc")

    links = stored(search(with_sets(members).withColumns({"part": F.lit(0), "query": F.lit(True)}), percent), "links")
    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = search_across(stored(with_sets(large), "large"), links, percent, block)
    reached = stored(components(links).withColumnRenamed("node", "first"), "reached")
    joined = profile.join(broadcast_up_to(equal), digest, "left").join(broadcast_up_to(reached), "first", "left")
    return joined.select(F.col("doc").alias(key), "n_shingles", F.coalesce("component", "first", "doc").alias("component_id"))
