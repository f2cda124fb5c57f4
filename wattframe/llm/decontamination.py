"""Find benchmark items inside training documents by MinHash containment.

Ordinary MinHash compares sets of like size and misses a short item in a long
document.  Containment needs no sketch of the document: an item's sketch holds
its smallest shingle hashes, and each of them lies in the document as often as
the item does.  Items are partitioned by size, and a partition's sketches are
one longer than the shingles that an item may miss there, so every document
that contains an item shares part of its sketch.  Only those pairs are
compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.functions.sizing import fence
from wattframe.llm.common import broadcast_up_to, stored

SHINGLE = 5
THRESHOLD = 0.8
#: Scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case; every character for itself in scripts without spaces."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $0 "), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(tokens: Column, n: int | Column, of: Callable[[Column], Column]) -> Column:
    """``of`` every run of ``n`` words; null if there are fewer words."""
    count = F.size(tokens) - (n - 1)
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), lambda i: of(F.slice(tokens, i, n))))


def shingles_of_lengths(tokens: Column, lengths: list[int], of: Callable[[Column], Column]) -> Column:
    """``of`` every run of each of the ``lengths``."""
    each = [shingles(tokens, n, of) for n in lengths]
    return each[0] if len(each) == 1 else F.concat(*[F.coalesce(runs, F.array()) for runs in each])


def joined(run: Column) -> Column:
    return F.array_join(run, " ")


def item_shingles(items: DataFrame, item_key: str, item_text: str, n: int) -> DataFrame:
    """Items with their distinct shingles, as text and hashed in ascending order, and the size class of each.

    An item of fewer than ``n`` words has one shingle of all its words; ``length`` says how many words a shingle has.
    """
    rows = fence(items.where(F.col(item_key).isNotNull()).select(F.col(item_key).alias("item"), words(F.col(item_text)).alias("words")))
    rows = rows.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(n)))
    runs, hashes = (F.array_distinct(shingles(F.col("words"), F.col("length"), of)) for of in (joined, F.xxhash64))
    rows = rows.select("item", "length", runs.alias("item_shingles"), F.array_sort(hashes).alias("hashes"))
    return rows.withColumn("n_item", F.size("item_shingles")).withColumn("size_class", F.floor(F.log2("n_item")).cast("int"))


def sketches(items: DataFrame, threshold: float) -> DataFrame:
    """The smallest hashes of each item.

    An item of the class c has fewer than 2^(c+1) shingles, and a document that
    contains the part ``threshold`` of them misses at most 1 - threshold.
    """
    largest = F.pow(F.lit(2.0), F.col("size_class") + 1) - 1
    missed = F.floor(largest * F.lit(1 - threshold) + F.lit(1e-9)).cast("int")
    return items.select("item", F.explode(F.slice("hashes", F.lit(1), missed + 1)).alias("hash"))


def find_contained(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
                   n: int = SHINGLE, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of a document and an item of which it holds at least the part ``threshold`` of the distinct ``n``-word shingles.

    Returns ``key``, ``item_key``, n_item (the item's shingles), n_shared and
    containment.  An item of fewer than ``n`` words is found where all of them
    stand in a row.  Null and empty texts match nothing.  Equal items are found each; rows of
    ``docs`` with the same key count as one document if either alone matches.
    """
    benchmark = stored(item_shingles(items, item_key, item_text, n), "items")
    lengths = sorted(r["length"] for r in benchmark.select("length").distinct().collect()) or [n]
    sketch = stored(sketches(benchmark, threshold), "sketches")
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("body"))
    # behind a fence, a text is split once and not again for each of its shingles
    split = fence(rows.select("doc", words(F.col("body")).alias("words")))
    hashed = split.select("doc", F.explode(shingles_of_lengths(F.col("words"), lengths, F.xxhash64)).alias("hash"))
    pairs = stored(hashed.join(broadcast_up_to(sketch), "hash").select("doc", "item").distinct(), "candidates")
    chosen = pairs.join(broadcast_up_to(benchmark.select("item", "item_shingles", "n_item"), 10_000), "item")
    texts = rows.join(broadcast_up_to(pairs.select("doc").distinct()), "doc", "left_semi")
    texts = fence(texts.select("doc", words(F.col("body")).alias("words"))).select("doc", shingles_of_lengths(F.col("words"), lengths, joined).alias("shingles"))
    shared = texts.join(chosen, "doc").withColumn("n_shared", F.size(F.array_intersect("item_shingles", "shingles")))
    found = shared.where(F.col("n_shared") >= F.ceil(F.col("n_item") * F.lit(threshold) - F.lit(1e-9)))
    best = found.groupBy("doc", "item", "n_item").agg(F.max("n_shared").alias("n_shared"))
    return best.select(F.col("doc").alias(key), F.col("item").alias(item_key), "n_item", "n_shared", (F.col("n_shared") / F.col("n_item")).alias("containment"))
