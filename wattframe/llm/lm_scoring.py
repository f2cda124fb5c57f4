"""Score texts with a word n-gram model held as a weighted backoff automaton.

A state is the longest run of words just read, up to ``ORDER`` - 1 of them, that
occurs in training.  It has an arc for every word that followed it there, and a
failure arc to the state that forgets the earliest word:

    arc      (n + MASS * p) / (N + MASS)     the word came n times in N visits; p is its probability one state down
    failure  MASS / (N + MASS)               and then the arc for the word one state down

So a state is trusted more the more often training visited it, and its
probabilities add up to one.  A text is read once from left to right, adding up
the weights of the arcs it takes.  No machine holds the whole automaton: each
block of documents gets the states and arcs that its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.llm.blocks import BLOCK_BYTES, answered, corpus_totals, in_blocks
from wattframe.llm.byte_hashes import joined_hashes, pieces, texts_of, word_hashes

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)  # the state before a text; the token after it
ORDER = 3  # words of the longest n-grams
SPARE_BITS = 16  # by which the hash of an n-gram exceeds their number: one in 65,000 is taken for another
MASS = 50.0  # visits that training must pay a state before it counts as much as the state below


def text_tokens(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of every text, an end after each, and how many tokens each text has."""
    data, offsets = texts_of(column)
    tokens, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for start, stop in pieces(offsets):
        own = offsets[start : stop + 1]
        words, n = word_hashes(data[own[0] : own[-1]], own - own[0])
        tokens.append(np.insert(words, np.cumsum(n), END))
        counts.append(n + 1)
    return np.concatenate(tokens), np.concatenate(counts)


def n_grams(tokens: np.ndarray, counts: np.ndarray, order: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of 1 to ``order`` tokens (a row a length) that end at each place, and the places' numbers in their texts.

    Place 0 is the start, which stands before every text.  Runs that would begin before it are 0.
    Of the hashes of two and more tokens only the first ``bits`` are kept, since those make up most of what is sent.
    """
    begins = np.cumsum(counts) - counts
    line = np.insert(tokens, begins, START)
    place = np.arange(len(line)) - np.repeat(begins + np.arange(len(counts)), counts + 1)
    runs = np.zeros((order, len(line)), np.uint64)
    runs[0] = line
    for n in range(1, order):
        runs[n, 1:] = joined_hashes(runs[n - 1, :-1], line[1:])
        runs[n, place < n] = 0
    runs[1:] &= np.uint64((1 << 64) - (1 << (64 - bits)))
    return runs, place


def vocabulary(texts: DataFrame) -> tuple[int, int]:
    """All tokens and the distinct ones of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(text_tokens(batch.column("body"))[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n})

    words = texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    total, distinct = words.agg(F.sum("n"), F.count("*")).first()
    return total or 0, distinct


def score_texts(docs: DataFrame, trains: Column, key: str = "doc_id", text: str = "text", order: int = ORDER, mass: float = MASS,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every row of ``docs``: ``key``, n_tokens, n_known, train_tokens, base_score and score.

    ``trains`` says which rows the model learns from.  Tokens are what stands
    between ASCII white space, with A-Z lowered, and an end after every text,
    so null and empty texts have one.  ``base_score`` is the log10 probability
    by single words, each counted half a time more than it occurs, and one
    unknown word; ``score`` is that of the automaton with n-grams of up to
    ``order`` words.  Without training rows every word is unknown.
    """
    texts = docs.where(trains).select(F.coalesce(F.col(text), F.lit("")).alias("body"))
    total, distinct = vocabulary(texts)
    blocks, number = in_blocks(docs, key, text, block_bytes, trains=F.coalesce(trains, F.lit(False)))
    normal = total + 0.5 * (distinct + 1)
    bits = min(64, (order * total).bit_length() + SPARE_BITS)

    def counted(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens, counts = text_tokens(rows["body"])
        runs, _ = n_grams(tokens, counts, order, bits)
        learned = np.repeat(rows["trains"].to_numpy(), counts + 1)
        keys, at = np.unique(runs, return_inverse=True)
        return keys, np.bincount(at.ravel(), ((runs != 0) & learned).ravel(), len(keys))

    def read(rows: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, counts = text_tokens(rows["body"])
        runs, place = n_grams(tokens, counts, order, bits)
        seen = answered(answers)[np.unique(runs, return_inverse=True)[1].reshape(runs.shape)]
        inside, begins = place > 0, np.cumsum(counts) - counts
        single = seen[0, inside]
        base = (single + 0.5) / normal
        weight = base
        for n in range(1, order):
            visits = np.roll(seen[n - 1], 1)[inside]  # of the state that the word is read in
            weight = (seen[n, inside] + mass * weight) / (visits + mass)  # a word without an arc takes the failure arc
        return pa.table({
            "doc": rows["doc"],
            "n_tokens": counts,
            "n_known": np.add.reduceat((single > 0).astype(np.int64), begins),
            "train_tokens": np.full(len(counts), total, np.int64),
            "base_score": np.add.reduceat(np.log10(base), begins),
            "score": np.add.reduceat(np.log10(weight), begins),
        })

    kind = blocks.schema["doc"].dataType.simpleString()
    schema = f"doc {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    answers = corpus_totals(blocks, counted, buckets=2 * number)
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(read, schema)
    return scored.withColumnRenamed("doc", key)
