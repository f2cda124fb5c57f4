"""Rank documents for queries by the words that they share, skipping with bounds on pairs of words.

Documents are indexed in blocks.  Each word's list has the documents that hold
it with what it adds to their score.  The words of a query are paired, and each
pair has the largest joint score of the documents on both lists stored.  That
is less than the two words' own maxima together, so a query can set more lists
aside: those whose bounds add up to less than the k-th best score so far.  Only
documents on the other lists can get in, and are looked up in those set aside.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.llm.common import stored
from wattframe.llm.ranking import Found, best, both, ranked, stored_together, visited

QUERY_BYTES = 8 << 20  # of queries whose words are looked for at once
PIECE = 1 << 20  # bytes of a text that are split into words together
#: Letters and digits of ASCII, A-Z as a-z, and all beyond ASCII make up words; the rest parts them.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


class Pair(NamedTuple):
    """One or two words of a query, by number, and how often it has each."""

    words: tuple[int, ...]
    times: tuple[int, ...]


def words(text: str | None) -> Iterator[list[bytes]]:
    """The words of ``text``, some at a time."""
    data = (text or "").encode().translate(WORD_BYTES)
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + PIECE)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop


def word_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Of each document its length ``n`` in words, the ``words`` that have a number, and the ``times`` that it has each."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            lengths, found = [], []
            for text in batch.column("body"):
                times, n = Counter(), 0
                for some in words(text.as_py()):
                    times.update(map(number, some))
                    n += len(some)
                times.pop(None, None)
                lengths.append(n)
                found.append(times)
            lists = {"words": [list(f) for f in found], "times": [list(f.values()) for f in found]}
            columns = {name: pa.array(values, pa.list_(pa.int32())) for name, values in lists.items()}
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "n": pa.array(lengths, pa.int64())} | columns)

    return docs.mapInArrow(count, "id bigint, n bigint, words array<int>, times array<int>")


class Index:
    """Some documents' lists, with the highest score on each and the highest joint score of each of the ``pairs``."""

    def __init__(self, rows: pa.RecordBatch, weights: np.ndarray, documents: int, length: int, pairs: set[Pair]):
        self.ids = rows.column("id").to_numpy()
        sizes = rows.column("words").value_lengths().to_numpy()
        numbers, times = (rows.column(name).flatten().to_numpy().astype(np.int64) for name in ("words", "times"))
        damping = 100 - 25 + 25 * rows.column("n").to_numpy() * documents // length
        scores = weights[numbers] * (1_000_000_000 * times // (1000 * times + 12 * np.repeat(damping, sizes)))
        order = np.argsort(numbers, kind="stable")
        self.starts = np.searchsorted(numbers[order], np.arange(len(weights) + 1))
        self.places, self.scores = np.repeat(np.arange(len(sizes)), sizes)[order], scores[order]
        self.bounds = {pair: self.bound(pair) for pair in pairs}

    def added(self, word: int, times: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with ``word``, in order, and what it adds to each."""
        own = slice(self.starts[word], self.starts[word + 1])
        return self.places[own], times * self.scores[own]

    def bound(self, pair: Pair) -> int:
        """The most that the words of ``pair`` add to any document, on one of their lists or on both."""
        lists = [self.added(*one) for one in zip(*pair)]
        highest = max(scores.max(initial=0) for _, scores in lists)
        if len(lists) == 2:
            (places, scores), (others, other_scores) = sorted(lists, key=lambda one: len(one[0]))
            at = np.searchsorted(others, places)
            shared = np.flatnonzero(at < len(others))
            shared = shared[others[at[shared]] == places[shared]]
            highest = max(highest, (scores[shared] + other_scores[at[shared]]).max(initial=0))
        return int(highest)

    def top(self, pairs: list[Pair], found: Found, k: int) -> Found:
        """The ``k`` best of what was found and of these documents."""
        pairs = sorted(pairs, key=self.bounds.get, reverse=True)
        rest = np.append(np.cumsum([self.bounds[p] for p in pairs][::-1])[::-1], 0)  # the most that each pair and those after it add
        enough = found.scores[-1] if len(found.ids) == k else 1
        total, read = np.zeros(len(self.ids), np.int64), 0
        while rest[read] >= enough:
            for one in zip(*pairs[read]):
                places, scores = self.added(*one)
                total[places] += scores
            read += 1
            if len(total) >= k and total.max() > rest[read]:
                enough = max(enough, np.partition(total, -k)[-k])
        likely = np.flatnonzero((total > 0) & (total + rest[read] >= enough))
        for i in range(read, len(pairs)):
            for one in zip(*pairs[i]):
                places, scores = self.added(*one)
                at = np.searchsorted(places, likely)
                there = np.flatnonzero(at < len(places))
                there = there[places[at[there]] == likely[there]]
                total[likely[there]] += scores[at[there]]
            likely = likely[total[likely] + rest[i + 1] >= enough]
        return best(both(found, Found(total[likely], self.ids[likely])), k)


def paired(times: Counter, weights: np.ndarray) -> list[Pair]:
    """The words of a query in pairs of like weight."""
    order = sorted(times, key=lambda word: (-weights[word], word))
    return [Pair(tuple(two), tuple(times[w] for w in two)) for two in (order[i : i + 2] for i in range(0, len(order), 2))]


def answers(docs: DataFrame, queries: list[tuple[int, str]], k: int) -> DataFrame:
    """The ``k`` best documents of each query: query_id, id, score and rank."""
    numbers: dict[bytes, int] = {}
    times = [Counter(numbers.setdefault(word, len(numbers)) for some in words(text) for word in some) for _, text in queries]
    counts = stored(word_counts(docs, numbers), "word-counts")
    documents, length = counts.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = dict(counts.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(w, 0) + 1))) for w in range(len(numbers))], np.int64)
    context = docs.sparkSession.sparkContext
    asked = context.broadcast((weights, [paired(own, weights) for own in times]))

    def visit(rows: pa.RecordBatch, found: list[Found]) -> list[Found]:
        weights, queries = asked.value
        index = Index(rows, weights, documents, length, {pair for pairs in queries for pair in pairs})
        return [index.top(pairs, f, k) for pairs, f in zip(queries, found)]

    return ranked(visited(counts.where("n > 0"), context.broadcast(np.array([i for i, _ in queries], np.int64)), visit), k)


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
    query_key: str = "item_id", query_text: str = "text", query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``query_key``, rank, ``key`` and score.

    Words are runs of ASCII letters and digits and of anything beyond ASCII,
    with A-Z lowered.  Each word of a query, repeats included, adds its weight
    times its share in the document.  The weight falls with the number of
    documents that hold the word; the share grows with how often the document
    has it, less so in long documents.  Ranks start at 1; equal scores come in
    order of the key.  Documents without a word of the query are no results.
    Null and empty texts have no words.  Rows without a key take no part; a
    repeated document is a result each time.  Of queries with the same key, the
    one with the smallest text is answered.
    """
    named = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("body"))
    asked = queries.select(F.col(query_key).cast("bigint").alias("id"), F.col(query_text).alias("body")).na.drop()
    asked = stored(asked.groupBy("id").agg(F.min("body").alias("body")), "queries")
    batches = (asked.agg(F.sum(F.octet_length("body") + 8)).first()[0] or 0) // query_bytes + 1
    parts = (answers(named, asked.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == b).collect(), k) for b in range(batches))
    return stored_together(parts, "ranked").select(F.col("query_id").alias(query_key), "rank", F.col("id").alias(key), "score")
